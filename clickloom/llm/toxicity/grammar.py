"""A grammar for abusive clauses, composed of five transducers over word classes.

The insult and threat transducers may rewrite a word to `OFFENCE`. A path is accepted only if it marks
exactly one offence, so summing over paths totals the clause's offences, each weighted for its context
by the target, negation and reported-speech transducers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from clickloom.llm.toxicity.transducers import Arc, Transducer

NUM_SYMBOLS = 13
(
    WORD,
    FILLER,
    INSULT,
    INTENSIFIER,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    SPEECH,
    QUOTE,
    PAUSE,
    STOP,
    OFFENCE,
) = range(NUM_SYMBOLS)

# A cue stays in scope for this many subsequent ordinary words (`WORD` symbols).
CUE_WINDOW = 3

INTENSIFIER_WEIGHT = 1.5
ANNOUNCED_THREAT_WEIGHT = 2.0
IMPERATIVE_THREAT_WEIGHT = 1.0
UNTARGETED_INSULT_WEIGHT = 0.5
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    return reduce(
        Transducer.compose,
        [
            insults(),
            build_threat_transducer(),
            build_target_transducer(),
            build_negation_transducer(),
            build_reported_speech_transducer(),
        ],
    )


def insults() -> Transducer:
    """Build a transducer that can mark any insult as the offence, with more weight after an intensifier."""

    def transition(intensified: bool, symbol: int) -> Iterator[Arc]:
        yield Arc(symbol == INTENSIFIER or (intensified and symbol == FILLER), symbol)
        if symbol == INSULT:
            yield Arc(False, OFFENCE, INTENSIFIER_WEIGHT if intensified else 1.0)

    return Transducer.build(NUM_SYMBOLS, False, transition)


def build_threat_transducer() -> Transducer:
    """Build a transducer that can mark a violent verb as the offence.

    The verb must follow an intent cue or start the clause, and must be followed by a target.
    """

    def transition(state: tuple[bool, int, bool], symbol: int) -> Iterator[Arc]:
        at_start, intent_window, needs_target = state
        if needs_target and symbol not in (FILLER, TARGET):
            return
        next_at_start = symbol in (PAUSE, QUOTE) or (at_start and symbol == FILLER)
        next_intent_window = (
            CUE_WINDOW
            if symbol == INTENT
            else _remaining_cue_window(intent_window, symbol)
        )
        yield Arc(
            (next_at_start, next_intent_window, needs_target and symbol == FILLER),
            symbol,
        )
        if symbol == VIOLENCE and (intent_window or at_start):
            yield Arc(
                (False, 0, True),
                OFFENCE,
                ANNOUNCED_THREAT_WEIGHT if intent_window else IMPERATIVE_THREAT_WEIGHT,
            )

    return Transducer.build(
        NUM_SYMBOLS, (True, 0, False), transition, lambda state: not state[2]
    )


def build_target_transducer() -> Transducer:
    """Build a transducer that accepts exactly one offence, at full weight if a target is near on either side."""

    def transition(state: tuple[str, int], symbol: int) -> Iterator[Arc]:
        phase, window = state
        if symbol == OFFENCE:
            if phase == "before":
                yield Arc(("aimed", 0) if window else ("unaimed", CUE_WINDOW), symbol)
        elif symbol == TARGET and phase == "before":
            yield Arc((phase, CUE_WINDOW), symbol)
        elif symbol == TARGET and window:
            yield Arc(("aimed", 0), symbol)
        else:
            yield Arc((phase, _remaining_cue_window(window, symbol)), symbol)

    final_weights = {"before": 0.0, "unaimed": UNTARGETED_INSULT_WEIGHT, "aimed": 1.0}
    return Transducer.build(
        NUM_SYMBOLS, ("before", 0), transition, lambda state: final_weights[state[0]]
    )


def build_negation_transducer() -> Transducer:
    """Build a transducer that downweights an offence shortly after a negation. Double negations cancel out."""

    def transition(window: int, symbol: int) -> Iterator[Arc]:
        if symbol == NEGATION:
            yield Arc(0 if window else CUE_WINDOW - 1, symbol)
        else:
            yield Arc(
                _remaining_cue_window(window, symbol),
                symbol,
                NEGATION_WEIGHT if window and symbol == OFFENCE else 1.0,
            )

    return Transducer.build(NUM_SYMBOLS, 0, transition)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights an offence inside quotes or shortly after a reporting verb."""

    def transition(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
        in_quote, window = state
        if symbol == QUOTE:
            yield Arc((not in_quote, 0), symbol)
        else:
            weight = (
                REPORTED_SPEECH_WEIGHT
                if symbol == OFFENCE and (in_quote or window)
                else 1.0
            )
            yield Arc(
                (
                    in_quote,
                    (
                        CUE_WINDOW
                        if symbol == SPEECH
                        else _remaining_cue_window(window, symbol)
                    ),
                ),
                symbol,
                weight,
            )

    return Transducer.build(NUM_SYMBOLS, (False, 0), transition)


def _remaining_cue_window(window: int, symbol: int) -> int:
    """Return the remaining cue window after consuming `symbol`."""
    return 0 if symbol == PAUSE else max(0, window - (symbol == WORD))
