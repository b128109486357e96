"""Deterministic finite-state transducers with weights that multiply along a path."""

from collections.abc import Callable, Collection, Hashable, Iterable, Iterator
from dataclasses import dataclass

Step = Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]
"""A transition function that maps (state, input symbol) to (next state, output symbol, weight)."""


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer that starts in state 0. `arcs[state][symbol]` is (next state, output symbol, weight)."""

    arcs: tuple[dict[Hashable, tuple[int, Hashable, float]], ...]

    @classmethod
    def build(
        cls, initial_state: Hashable, alphabet: Collection[Hashable], step: Step
    ) -> "Transducer":
        """Build the transition table by evaluating `step` for every state reachable from `initial_state`."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = (state_ids[next_state], output, weight)
        return cls(tuple(arcs))

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composed transducer that applies `other` to the output of this one."""

        def step(
            states: tuple[int, int], symbol: Hashable
        ) -> tuple[Hashable, Hashable, float]:
            self_state, intermediate, self_weight = self.arcs[states[0]][symbol]
            other_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer.build((0, 0), self.arcs[0].keys(), step)

    def run(self, symbols: Iterable[Hashable]) -> Iterator[tuple[Hashable, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
