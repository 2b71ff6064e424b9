"""Word classes and tokenization for the abuse grammar."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.common.batches import lookup_indices
from clickloom.llm.common.words import NON_ALPHANUMERIC, Words
from clickloom.llm.toxicity import grammar

# Common English words for each class. Additional insults in any language are learned from labelled documents.
ENGLISH_WORD_CLASSES = {
    grammar.INSULT: """
        asshole assholes bastard bastards bitch bitches cretin cretins dimwit dumbass halfwit idiot
        idiotic idiots imbecile imbeciles jackass loser losers lowlife moron moronic morons pathetic
        scum scumbag scumbags stupid""",
    grammar.INTENSIFIER: "absolute bloody complete damn fucking so such total utter utterly",
    grammar.VIOLENCE: "beat behead burn choke drown hang hurt kill lynch murder shoot stab strangle torture",
    grammar.INTENT: "going gonna i'll shall should wanna want we'll will",
    grammar.TARGET: """
        he he's her him she she's them they they're y'all you you're your yourself yourselves""",
    grammar.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not
        wasn't weren't won't wouldn't""",
    grammar.SPEECH: """
        alleged called calling claimed claims posted quoted reported said says shouted told wrote yelled""",
    grammar.FILLER: "a all am an are be being go is just really that the to very was were",
    grammar.PAUSE: ", : although but however yet",
    grammar.QUOTE: '"',
}
CLAUSE_ENDS = ".!?;\n"
STEM_LENGTHS = (4, 5, 6)
STEM_MARK = "*"

_PUNCTUATION = f'{CLAUSE_ENDS},:"'.encode()
_SEPARATORS = NON_ALPHANUMERIC.replace(b"'", b"")
# Maps typographic punctuation to its ASCII replacement.
_PUNCTUATION_TO_ASCII = {
    "“": '"',
    "”": '"',
    "„": '"',
    "«": '"',
    "»": '"',
    "‘": "'",
    "’": "'",
    "—": ",",
    "…": ".",
}


def split_tokens(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the word and punctuation tokens, a lowercased vocabulary, and each token's vocabulary index."""
    normalized = [
        _normalize_punctuation(text)
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
    tokens = Words(pa.array(normalized, pa.string()), _SEPARATORS, _PUNCTUATION)
    encoded = tokens.strings().dictionary_encode()
    return (
        tokens,
        pc.utf8_trim(pc.utf8_lower(encoded.dictionary), "'"),
        encoded.indices.to_numpy(),
    )


def _normalize_punctuation(encoded: bytes) -> str:
    text = encoded.decode(errors="replace")
    for typographic, replacement in _PUNCTUATION_TO_ASCII.items():
        text = text.replace(typographic, replacement)
    return text


def expand_word_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems, such as `idio*`. A stem is null if the word is too short."""
    lengths = pc.utf8_length(vocabulary)
    forms = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "", STEM_MARK
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return forms


class Lexicon:
    """Maps words to a class and strength. Words in `classes` have strength 1; `insults` supplies its own."""

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        classes: Mapping[int, str] = ENGLISH_WORD_CLASSES,
    ):
        entries = {
            term: (grammar.INSULT, strength)
            for term, strength in (insults or {}).items()
        }
        entries |= {
            word: (symbol, 1.0)
            for symbol, words in classes.items()
            for word in words.split()
        }
        entries |= dict.fromkeys(CLAUSE_ENDS, (grammar.STOP, 1.0))
        symbols, strengths = zip(*entries.values(), (grammar.WORD, 0.0))
        self.insults = dict(insults or {})
        self._terms = pa.array(list(entries))
        self._symbols = np.array(symbols, np.int8)
        self._strengths = np.array(strengths)

    def classify(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the class and strength of the strongest matching entry for each word."""
        entry_indices = np.stack(
            [
                lookup_indices(form, self._terms)
                for form in expand_word_forms(vocabulary)
            ]
        )
        best_indices = entry_indices[
            self._strengths[entry_indices].argmax(axis=0), np.arange(len(vocabulary))
        ]
        return self._symbols[best_indices], self._strengths[best_indices]
