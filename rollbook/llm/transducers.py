"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any

# Maps (state, input symbol) to (next state, output symbol, arc weight).
TransitionRule = Callable[[Any, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """Transition table where ``arcs[state][symbol]`` is (next state, output, weight).

    State 0 is the start state.
    """

    arcs: Sequence[Sequence[tuple[int, int, float]]]

    @classmethod
    def from_rule(
        cls, rule: TransitionRule, start: Hashable, num_symbols: int
    ) -> "Transducer":
        """Build the transition table for all states reachable from ``start`` under ``rule``."""
        states, arcs = [start], []
        while len(arcs) < len(states):
            row = []
            for symbol in range(num_symbols):
                state, output, weight = rule(states[len(arcs)], symbol)
                if state not in states:
                    states.append(state)
                row.append((states.index(state), int(output), weight))
            arcs.append(row)
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def composed_rule(
            states: tuple[int, int], symbol: int
        ) -> tuple[tuple[int, int], int, float]:
            state, intermediate, weight = self.arcs[states[0]][symbol]
            other_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (state, other_state), output, weight * other_weight

        return Transducer.from_rule(composed_rule, (0, 0), len(self.arcs[0]))

    def transduce(self, symbols: Iterable[int]) -> list[tuple[int, int, float]]:
        """Return the arcs traversed while consuming ``symbols``."""
        path, state = [], 0
        for symbol in symbols:
            path.append(arc := self.arcs[state][symbol])
            state = arc[0]
        return path
