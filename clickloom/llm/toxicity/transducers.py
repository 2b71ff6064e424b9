"""Weighted finite-state transducers that consume and emit one symbol per transition.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START_STATE = 0


class Arc(NamedTuple):
    """A transition to `state` that emits `output`."""

    state: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with transitions in `arcs[state][symbol]` and final weights in `finals[state]`."""

    arcs: Sequence[Sequence[Sequence[Arc]]]
    finals: Sequence[float]

    @classmethod
    def build(
        cls,
        num_symbols: int,
        start: Hashable,
        transition: Callable[[Hashable, int], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer by assigning ids to the states reachable from `start` via `transition`."""
        states = [start]
        state_ids = {start: START_STATE}
        arcs = []
        for state in states:
            arcs_by_symbol = [
                list(transition(state, symbol)) for symbol in range(num_symbols)
            ]
            for arc in (
                arc
                for outgoing in arcs_by_symbol
                for arc in outgoing
                if arc.state not in state_ids
            ):
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            arcs.append(
                [
                    [arc._replace(state=state_ids[arc.state]) for arc in outgoing]
                    for outgoing in arcs_by_symbol
                ]
            )
        return cls(arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(state: tuple[int, int], symbol: int) -> Iterable[Arc]:
            for first in self.arcs[state[0]][symbol]:
                for second in other.arcs[state[1]][first.output]:
                    yield Arc(
                        (first.state, second.state),
                        second.output,
                        first.weight * second.weight,
                    )

        def final_weight(state: tuple[int, int]) -> float:
            return self.finals[state[0]] * other.finals[state[1]]

        return Transducer.build(
            len(self.arcs[START_STATE]),
            (START_STATE, START_STATE),
            transition,
            final_weight,
        )

    def total_weight(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Sum the weights of all paths that consume `symbols`, using the forward algorithm.

        When a transition rewrites its input symbol, its weight is multiplied by that symbol's strength.
        """
        state_weights = {START_STATE: 1.0}
        for symbol, strength in zip(symbols, strengths):
            next_weights: dict[int, float] = {}
            for state, state_weight in state_weights.items():
                for next_state, output, arc_weight in self.arcs[state][symbol]:
                    path_weight = (
                        state_weight
                        * arc_weight
                        * (1.0 if output == symbol else strength)
                    )
                    next_weights[next_state] = (
                        next_weights.get(next_state, 0.0) + path_weight
                    )
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
