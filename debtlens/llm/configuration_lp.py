"""Bin packing on a length histogram, using the configuration linear program (LP) of Gilmore and Gomory (1961).

A configuration is a tuple of lengths that fit into one sequence. The LP covers the demand for each length
with as few sequences as possible. Its size depends only on the capacity, not on the counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Keeps the intermediate sums for each step of the knapsack table within the CPU cache.
_CAPACITIES_PER_STEP = 30


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, packing exactly ``counts[length]`` pieces of each length.

    The capacity is the last index of ``counts``. The fractional solution is rounded down, and the
    remaining pieces are packed with best-fit decreasing.
    """
    capacity = len(counts) - 1
    remaining = counts.tolist()
    plan: Counter[Configuration] = Counter()
    for configuration, amount in sorted(
        solve_fractional_cover(counts).items(), key=lambda item: -sum(item[0])
    ):
        multiplicities = Counter(configuration)
        n_sequences = min(
            math.floor(amount + 1e-9),
            *(remaining[length] // count for length, count in multiplicities.items()),
        )
        if n_sequences:
            plan[configuration] = n_sequences
            for length in configuration:
                remaining[length] -= n_sequences
    return pack_best_fit(plan, remaining, capacity)


def solve_fractional_cover(
    counts: np.ndarray,
    step_size: float = 0.5,
    rate: float = 0.02,
    length_bias: float = 0.02,
    tolerance: float = 0.01,
) -> dict[Configuration, float]:
    """Compute a fractional cover of the histogram using multiplicative weights.

    Each iteration prices all configurations with one knapsack table and adds those within ``tolerance``
    of the best, each covering at most a ``step_size`` fraction of any length's demand. A length's price
    decays exponentially at ``rate`` with the fraction covered, and drops to zero once its demand is met.
    Initial prices are proportional to length, plus a ``length_bias`` premium for long pieces, which are
    hard to place late.
    """
    relative_lengths = np.arange(len(counts)) / (len(counts) - 1)
    prices = np.where(
        counts > 0, relative_lengths * (1 + length_bias * relative_lengths), 0
    )
    uncovered = counts.astype(float)
    solution = Counter()
    while prices.any():
        for configuration in find_best_configurations(
            prices.astype(np.float32), tolerance
        ):
            lengths, multiplicities = np.unique(configuration, return_counts=True)
            amount = (
                np.minimum(
                    uncovered[lengths],
                    np.maximum(np.ceil(step_size * counts[lengths]), multiplicities),
                )
                / multiplicities
            ).min()
            solution[configuration] += amount
            uncovered[lengths] -= amount * multiplicities
            prices[lengths] *= np.exp(
                -rate * amount * multiplicities / counts[lengths]
            ) * (uncovered[lengths] > 1e-9 * counts[lengths])
    return solution


def build_knapsack_table(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal unbounded knapsack value and its split point (0 for a single piece) for every capacity.

    Any multi-piece solution splits into one part of at most half the capacity and a remainder that is either a
    single piece or at most two thirds of the capacity. This allows solving many capacities in one vectorized step.
    """
    capacity = len(prices) - 1
    best_values = np.maximum.accumulate(prices)
    splits = np.zeros(capacity + 1, np.int64)
    max_solved = 1
    while max_solved < capacity:
        batch_end = min(
            capacity, max_solved + min(max(max_solved // 2, 1), _CAPACITIES_PER_STEP)
        )
        max_split = batch_end // 2
        capacities = slice(max_solved + 1, batch_end + 1)
        sums = (
            sliding_window_view(
                best_values[max_solved + 1 - max_split : batch_end], max_split
            )
            + best_values[max_split:0:-1].copy()
        )
        best_indices = sums.argmax(axis=1)
        values = sums[np.arange(len(sums)), best_indices]
        splits[capacities] = np.where(
            values > best_values[capacities], max_split - best_indices, 0
        )
        best_values[capacities] = np.maximum(best_values[capacities], values)
        max_solved = batch_end
    return best_values, splits


def find_best_configurations(
    prices: np.ndarray, tolerance: float
) -> Iterator[Configuration]:
    """Yield the highest-value configuration, then others within ``tolerance`` of it. No two share a length."""
    best_values, splits = build_knapsack_table(prices)
    lengths = np.arange(len(prices))
    best_pieces = np.maximum.accumulate(
        lengths * (prices > 0) * (prices == np.maximum.accumulate(prices))
    ).tolist()
    solutions: list[Configuration] = []
    for capacity, split in enumerate(splits.tolist()):
        solutions.append(
            solutions[split] + solutions[capacity - split]
            if split
            else (best_pieces[capacity],) * (best_pieces[capacity] > 0)
        )

    values = np.where(prices > 0, prices + best_values[::-1], 0)
    used_lengths = set()
    n_candidates = np.count_nonzero(values >= (1 - tolerance) * values.max())
    for length in np.lexsort((-lengths, -values))[:n_candidates].tolist():
        if length not in used_lengths and used_lengths.isdisjoint(
            other_lengths := solutions[-1 - length]
        ):
            used_lengths.update((length, *other_lengths))
            yield tuple(sorted((length, *other_lengths), reverse=True))


def pack_best_fit(
    plan: Counter[Configuration], counts: list[int], capacity: int
) -> Counter[Configuration]:
    """Add pieces to a plan using best-fit decreasing. Identical sequences are updated as a group."""
    groups = sorted(
        (capacity - sum(configuration), configuration, n_sequences)
        for configuration, n_sequences in plan.items()
    )
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            index = bisect_left(groups, (length,))
            free_capacity, configuration, n_sequences = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            pieces_per_sequence = min(free_capacity // length, remaining)
            n_filled = min(n_sequences, remaining // pieces_per_sequence)
            insort(
                groups,
                (
                    free_capacity - pieces_per_sequence * length,
                    configuration + (length,) * pieces_per_sequence,
                    n_filled,
                ),
            )
            if configuration and n_sequences > n_filled:
                insort(groups, (free_capacity, configuration, n_sequences - n_filled))
            remaining -= n_filled * pieces_per_sequence
    final_plan: Counter[Configuration] = Counter()
    for _, configuration, n_sequences in groups:
        final_plan[configuration] += n_sequences
    return final_plan
