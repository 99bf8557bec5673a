"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends only on the window size, not on the number of chunks in the histogram.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_EXPANSIONS = 40
SWEEPS_PER_EXPANSION = 8
TOLERANCE = 1e-3


class PackingPattern(NamedTuple):
    """The chunk lengths packed into one sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack all ``histogram[n]`` chunks of each length ``n``. The last index is the window size."""
    remaining = histogram.copy()
    strategies = enumerate_packing_strategies(histogram)
    counts = solve_repeat_counts(strategies, histogram)
    rounded_patterns = (
        _allocate_pattern(
            remaining,
            tuple(filter(None, strategies[index].tolist())),
            round(counts[index]),
        )
        for index in np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts >= 0.5)
        ]
    )
    return [
        *(pattern for pattern in rounded_patterns if pattern.repeats),
        *_pack_greedily(remaining),
    ]


def enumerate_packing_strategies(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill the window, longest first and zero-padded."""
    window = len(histogram) - 1
    shortest, middle = np.triu_indices(window // 2 + 1)
    strategies = np.column_stack([window - shortest - middle, middle, shortest])
    is_available = (histogram[strategies] > 0) | (strategies == 0)
    return strategies[(strategies[:, 0] >= middle) & is_available.all(axis=1)]


def solve_repeat_counts(strategies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each strategy's repeat count to the histogram using non-negative least squares.

    Coordinate descent runs on a working set that is expanded with the highest-gain strategy for each length. This
    keeps the solution sparse, which limits rounding error.
    """
    same_length = (strategies[:, :, None] == strategies[:, None, :]) & (
        strategies[:, :, None] > 0
    )
    squared_norms = same_length.sum(axis=(1, 2))
    counts = np.zeros(len(strategies))
    residual = histogram.astype(np.float64)
    for _ in range(MAX_EXPANSIONS):
        gains = residual[strategies].sum(axis=1) / np.sqrt(squared_norms)
        if np.where(counts > 0, abs(gains), gains).max(initial=0) < TOLERANCE:
            break
        candidates = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]
        best_per_length = [
            candidates[np.unique(lengths, return_index=True)[1]]
            for lengths in strategies[candidates].T
        ]
        working_set = np.unique(
            np.concatenate([np.flatnonzero(counts), *best_per_length])
        )
        counts[working_set], residual = _run_coordinate_descent(
            strategies[working_set],
            squared_norms[working_set],
            counts[working_set],
            residual,
        )
    return counts


def _run_coordinate_descent(
    strategies: np.ndarray,
    squared_norms: np.ndarray,
    initial_counts: np.ndarray,
    initial_residual: np.ndarray,
) -> tuple:
    counts = initial_counts.tolist()
    residual = initial_residual.tolist()
    terms = list(enumerate(zip(strategies.tolist(), squared_norms.tolist())))
    for _ in range(SWEEPS_PER_EXPANSION):
        for index, ((first, second, third), squared_norm) in terms:
            step = max(
                (residual[first] + residual[second] + residual[third]) / squared_norm,
                -counts[index],
            )
            counts[index] += step
            for length in (first, second, third):
                residual[length] -= step
            residual[0] = 0.0
    return counts, np.array(residual)


def _pack_greedily(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield patterns built from the longest chunks that fit, repeating each as often as the remaining counts allow."""
    while lengths := np.flatnonzero(remaining).tolist():
        capacity = len(remaining) - 1
        selected_lengths = []
        while num_candidates := bisect_right(lengths, capacity):
            length = lengths[num_candidates - 1]
            lengths = lengths[: num_candidates - 1]
            num_chunks = min(int(remaining[length]), capacity // length)
            selected_lengths += [length] * num_chunks
            capacity -= length * num_chunks
        yield _allocate_pattern(
            remaining, tuple(selected_lengths), int(remaining.max())
        )


def _allocate_pattern(
    remaining: np.ndarray, lengths: tuple[int, ...], max_repeats: int
) -> PackingPattern:
    """Allocate up to ``max_repeats`` copies of a pattern, deducting their chunks from ``remaining`` in place."""
    length_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in length_counts.items()),
    )
    for length, count in length_counts.items():
        remaining[length] -= repeats * count
    return PackingPattern(lengths, repeats)
