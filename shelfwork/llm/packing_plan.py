"""Plan sequence packing using only a histogram of piece lengths (Krell et al., 2021).

Lengths are rounded up to a coarse grid. All combinations up to a maximum depth that exactly fill a sequence are
enumerated, and non-negative least squares (NNLS) finds a repeat count for each. The counts are rounded, and remaining
pieces are packed greedily at their exact lengths. The cost depends on the sequence length, not the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfwork.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class PackingPlan:
    """A mapping from runs of consecutive pieces to sequences, with pieces indexed from 0 by ascending length.

    Run r starts at piece `first_piece[r]` and assigns `per_sequence[r]` pieces to each sequence, starting at
    `first_sequence[r]`. The first `solved_sequences` sequences come from NNLS and the rest from greedy packing.
    """

    first_piece: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    solved_sequences: int


def plan_packing(
    histogram: np.ndarray, grid: int = 256, max_depth: int = 4
) -> PackingPlan:
    """Build a plan for `histogram[n]` pieces of length n, from 1 to the sequence length (the histogram's last index).

    Combinations have at most `max_depth` pieces, with lengths on a grid of at most `grid` steps.
    """
    sequence_length = len(histogram) - 1
    bucket_width = -(-sequence_length // grid)
    capacity = sequence_length // bucket_width
    bucket_by_length = -(-np.arange(sequence_length + 1) // bucket_width)
    bucket_counts = np.bincount(bucket_by_length, histogram).astype(np.int64)

    runs: list[tuple[int, int, int]] = []
    bucket_ends = bucket_counts.cumsum()
    solved_sequences = _assign_pieces(
        _iter_nnls_patterns(bucket_counts[: capacity + 1].copy(), max_depth),
        bucket_ends,
        runs,
        0,
    )
    start_offsets = lengths_to_offsets(histogram)[:-1]
    remaining_counts = np.clip(
        bucket_ends[bucket_by_length] - start_offsets, 0, histogram
    )
    _assign_pieces(
        _iter_greedy_patterns(remaining_counts.copy()),
        start_offsets + remaining_counts,
        runs,
        solved_sequences,
    )
    return PackingPlan(
        *np.array(sorted(runs), np.int64).reshape(-1, 3).T, solved_sequences
    )


def iter_exact_fit_combinations(
    sizes: Sequence[int], capacity: int, max_depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield zero-padded multisets of up to `max_depth` sizes that sum to `capacity`. `sizes` must be descending."""
    if max_depth == 1:
        yield from [(capacity,)] if capacity in sizes else []
        return
    for i, size in enumerate(sizes):
        if size * max_depth < capacity:
            return
        if size == capacity:
            yield size, *[0] * (max_depth - 1)
        elif size < capacity:
            yield from (
                (size, *rest)
                for rest in iter_exact_fit_combinations(
                    sizes[i:], capacity - size, max_depth - 1
                )
            )


def solve_nonnegative_repeats(
    combinations: np.ndarray, piece_counts: np.ndarray
) -> dict[int, float]:
    """Fit the combinations' repeat counts to `piece_counts` using the Lawson-Hanson active-set method.

    Residuals are weighted by size, because leftover short pieces are easy to pack. Returns the positive repeat counts.
    """
    weights = np.sqrt(np.arange(len(piece_counts)) / len(piece_counts))
    target = weights * piece_counts
    sizes_by_slot = combinations.T.copy()
    selected = np.zeros(0, int)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(piece_counts)))
    for _ in range(4 * len(piece_counts) if len(combinations) else 0):
        gains = (weights * (target - repeats @ columns))[sizes_by_slot].sum(axis=0)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= 1e-3:
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack(
            [
                columns,
                weights * np.bincount(combinations[best], minlength=len(piece_counts)),
            ]
        )
        while (solution := _least_squares(columns, target)).min(initial=1) < 0:
            is_negative = solution < 0
            repeats += (
                repeats[is_negative] / (repeats - solution)[is_negative]
            ).min() * (solution - repeats)
            keep_mask = ~is_negative | (repeats > repeats[is_negative].min())
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
        repeats = solution
    return dict(zip(selected.tolist(), repeats.tolist()))


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        columns @ columns.T + 1e-12 * np.eye(len(columns)), columns @ target
    )


def _iter_nnls_patterns(
    piece_counts: np.ndarray, max_depth: int
) -> Iterator[tuple[Counter, int]]:
    """Yield NNLS patterns with their repeat counts, rounded and capped by the available pieces."""
    sizes = np.flatnonzero(piece_counts)[::-1].tolist()
    combinations = np.array(
        list(iter_exact_fit_combinations(sizes, len(piece_counts) - 1, max_depth)), int
    ).reshape(-1, max_depth)
    for index, fractional_repeats in sorted(
        solve_nonnegative_repeats(combinations, piece_counts).items(),
        key=lambda item: -item[1],
    ):
        pattern = Counter(size for size in combinations[index].tolist() if size)
        if repeats := _consume_supply(piece_counts, pattern, round(fractional_repeats)):
            yield pattern, repeats


def _iter_greedy_patterns(piece_counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield patterns built from the longest pieces that fit, each repeated as often as the available pieces allow."""
    while piece_counts.any():
        pattern = Counter()
        remaining_capacity = len(piece_counts) - 1
        size = remaining_capacity + 1
        while len(
            candidate_sizes := np.flatnonzero(
                piece_counts[: min(remaining_capacity + 1, size)]
            )
        ):
            size = int(candidate_sizes[-1])
            pattern[size] = min(remaining_capacity // size, int(piece_counts[size]))
            remaining_capacity -= size * pattern[size]
        yield pattern, _consume_supply(piece_counts, pattern, int(piece_counts.max()))


def _consume_supply(
    piece_counts: np.ndarray, pattern: Counter, max_repeats: int
) -> int:
    repeats = min(
        max_repeats,
        *(int(piece_counts[size]) // count for size, count in pattern.items()),
    )
    for size, count in pattern.items():
        piece_counts[size] -= repeats * count
    return repeats


def _assign_pieces(
    patterns: Iterator[tuple[Counter, int]],
    end_offsets: np.ndarray,
    runs: list,
    sequence_id: int,
) -> int:
    """Append runs to `runs`, allocating each size's pieces from the end. Return the next unused sequence id."""
    for pattern, repeats in patterns:
        for size, count in pattern.items():
            end_offsets[size] -= repeats * count
            runs.append((int(end_offsets[size]), sequence_id, count))
        sequence_id += repeats
    return sequence_id
