"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights multiply along a path."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition with its target state, output symbol and weight."""

    target: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed by state and input symbol, with a final weight per state. The start state is 0."""

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    finals: Sequence[float]

    @classmethod
    def of(
        cls,
        symbols: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Self:
        """Build a transducer by enumerating the states reachable from ``start`` through ``transition``."""
        states, arcs = [start], []
        state_ids = {start: 0}

        def index_target(arc: Arc) -> Arc:
            if arc.target not in state_ids:
                state_ids[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_ids[arc.target])

        while len(arcs) < len(states):
            arcs.append(
                {
                    symbol: [
                        index_target(arc)
                        for arc in transition(states[len(arcs)], symbol)
                    ]
                    for symbol in symbols
                }
            )
        return cls(arcs, [float(final_weight(state)) for state in states])

    def __matmul__(self, after: Self) -> Self:
        """Compose two transducers, feeding this one's output into ``after``."""

        def transition(states: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for first in self.arcs[states[0]][symbol]:
                for second in after.arcs[states[1]][first.output]:
                    yield Arc(
                        (first.target, second.target),
                        second.output,
                        first.weight * second.weight,
                    )

        return self.of(
            self.arcs[0],
            (0, 0),
            transition,
            lambda states: self.finals[states[0]] * after.finals[states[1]],
        )

    def __or__(self, other: Self) -> Self:
        """Return the union, which contains the paths of both transducers."""
        operands = (self, other)

        def transition(
            states: tuple[tuple[int, int], ...], symbol: str
        ) -> Iterable[Arc]:
            for side, state in states:
                yield from (
                    arc._replace(target=((side, arc.target),))
                    for arc in operands[side].arcs[state][symbol]
                )

        def final_weight(states: tuple[tuple[int, int], ...]) -> float:
            return sum(operands[side].finals[state] for side, state in states)

        return self.of(self.arcs[0], ((0, 0), (1, 0)), transition, final_weight)

    def marked_weights(
        self, tokens: Iterable[tuple[str, str]], marker: str
    ) -> dict[str, float]:
        """Run on (word, symbol) pairs and sum accepting path weights, grouped by the word that emitted ``marker``."""
        paths = {(0, None): 1.0}
        for word, symbol in tokens:
            next_paths = defaultdict(float)
            for (state, marked_word), weight in paths.items():
                for target, output, arc_weight in self.arcs[state][symbol]:
                    next_paths[target, word if output == marker else marked_word] += (
                        weight * arc_weight
                    )
            paths = next_paths
        totals = defaultdict(float)
        for (state, marked_word), weight in paths.items():
            if self.finals[state]:
                totals[marked_word] += weight * self.finals[state]
        return totals
