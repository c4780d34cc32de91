"""Deterministic weighted finite-state transducers, and their composition.

An arc's weight is a tuple of feature names, and a path's weight is their concatenation. Numeric
weights are assigned to the features later, so they can be learned without rebuilding the transducer.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its target state, output symbol and features."""

    target: Hashable
    output: int
    features: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed as ``arcs[state][symbol]``, with start state 0."""

    arcs: list[list[Arc]]

    @classmethod
    def from_rule(
        cls, rule: Callable[[Hashable, int], Arc], start_state: Hashable, n_symbols: int
    ) -> Transducer:
        """Build the transition table of ``rule`` for all states reachable from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        while len(arcs) < len(states):
            outgoing_arcs = [
                rule(states[len(arcs)], symbol) for symbol in range(n_symbols)
            ]
            for arc in outgoing_arcs:
                if arc.target not in state_ids:
                    state_ids[arc.target] = len(states)
                    states.append(arc.target)
            arcs.append(
                [arc._replace(target=state_ids[arc.target]) for arc in outgoing_arcs]
            )
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other``, combining their features."""

        def composed_transition(state: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[state[0]][symbol]
            second = other.arcs[state[1]][first.output]
            features = first.features + second.features
            return Arc((first.target, second.target), second.output, features)

        return Transducer.from_rule(composed_transition, (0, 0), len(self.arcs[0]))

    def weigh(self, symbols: Iterable[int]) -> list[str]:
        """Return the features emitted along the path that consumes ``symbols``."""
        state, path_features = 0, []
        for symbol in symbols:
            state, _, features = self.arcs[state][symbol]
            path_features += features
        return path_features
