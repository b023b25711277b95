"""Plan the bin packing of chunks into sequences using the linear grouping scheme.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + epsilon in linear
time" (1981). Chunks of equal length are interchangeable, so the input is a histogram and the output
is a list of runs of identical sequences. The capacity bounds both, regardless of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Relative optimality tolerance of the linear program.
TOLERANCE = 1e-6


class Grouping(NamedTuple):
    """Grouping settings: chunks over ``large_share`` of the capacity form ``group_count`` groups."""

    large_share: float
    group_count: int


# A lower large_share lets the linear program place more chunks, but leaves fewer to fill the gaps.
GROUPINGS = (Grouping(1 / 3, 256), Grouping(1 / 4, 128))


class Run(NamedTuple):
    """A run of ``count`` identical sequences, each with ``room`` tokens of remaining capacity.

    ``contents`` lists the (length, chunk count) pairs in each sequence.
    """

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def add(self, count: int, length: int, n_chunks: int) -> "Run":
        """Return ``count`` of these sequences, each with ``n_chunks`` more chunks of ``length``."""
        return Run(
            self.room - length * n_chunks, count, (*self.contents, (length, n_chunks))
        )


def plan_sequences(
    histogram: dict[int, int], capacity: int, groupings: Sequence[Grouping] = GROUPINGS
) -> list[Run]:
    """Pack ``histogram`` (chunk counts by length), approximately minimizing the sequence count.

    Large chunks are sorted into equal-sized groups and rounded up to their group's maximum length.
    A linear program selects configurations of those few sizes, which are then filled with the actual
    chunks. Small chunks, and any left over from rounding the solution, are placed by best-fit
    decreasing. Each of the ``groupings`` is tried, and the first with the fewest sequences is used.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    plans = [
        _plan_with_grouping(histogram, capacity, *grouping) for grouping in groupings
    ]
    return min(plans, key=lambda runs: sum(run.count for run in runs))


def _plan_with_grouping(
    histogram: dict[int, int], capacity: int, large_share: float, group_count: int
) -> list[Run]:
    large = {
        n: count
        for n, count in histogram.items()
        if large_share * capacity < n < capacity
    }
    groups = linear_groups(large, group_count)
    runs = [
        run
        for group_indices, count in choose_configurations(groups, capacity)
        for run in _fill_slots(
            [groups[index] for index in group_indices], count, capacity
        )
    ]
    remaining = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    for group in groups:
        remaining.update(group)
    return best_fit(runs, remaining, capacity)


def linear_groups(histogram: dict[int, int], group_count: int) -> list[Counter]:
    """Split chunks, longest first, into histograms of equal cardinality; the last may be smaller."""
    cardinality = -(-sum(histogram.values()) // group_count)
    groups, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                groups.append(Counter())
                free_slots = cardinality
            n_assigned = groups[-1][length] = min(count, free_slots)
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def choose_configurations(
    groups: list[Counter], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (group indices, sequence count) pairs, where the listed groups fit in one sequence.

    Solves the cutting-stock linear program by the simplex method with column generation, then
    rounds down. Demands are perturbed because equal values cause degeneracy and stall the solver.
    """
    if not groups:
        return []
    sizes = np.array([max(group) for group in groups])
    demands = np.array([group.total() for group in groups], float)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    solution = inverse @ (
        demands * (1 + TOLERANCE * np.random.default_rng(0).random(len(sizes)))
    )

    while len(
        candidates := _improving_configurations(sizes, inverse.sum(axis=0), capacity)
    ):
        while (gains := candidates @ inverse.sum(axis=0)).max() > 1 + TOLERANCE / 2:
            entering = candidates[gains.argmax()]
            direction = inverse @ entering
            eligible_rows = np.flatnonzero(direction > TOLERANCE)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            solution -= direction * step
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )

    counts = np.floor(inverse @ demands + TOLERANCE).astype(np.int64)
    group_indices = np.arange(len(groups))
    return [
        (np.repeat(group_indices, config).tolist(), int(n))
        for config, n in zip(basis, counts)
        if n > 0
    ]


def _improving_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the knapsack pricing subproblem.

    For each size, return the highest-value configuration containing it, if that value exceeds the
    cost of one sequence.
    """
    residual = np.arange(capacity + 1) - sizes[:, None]
    best_values, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // sizes.min() - 1):
        values = np.where(
            residual >= 0, dual_prices[:, None] + best_values[residual], 0
        )
        choices.append(
            np.where(values.max(axis=0) > best_values, values.argmax(axis=0), -1)
        )
        best_values = np.maximum(best_values, values.max(axis=0))

    configs = np.eye(len(sizes))
    free_capacity = capacity - sizes
    for choice in reversed(choices):
        extendable = np.flatnonzero(choice[free_capacity] >= 0)
        added = choice[free_capacity[extendable]]
        configs[extendable, added] += 1
        free_capacity[extendable] -= sizes[added]
    return configs[configs @ dual_prices > 1 + TOLERANCE]


def _fill_slots(slots: list[Counter], count: int, capacity: int) -> list[Run]:
    """Fill ``count`` sequences with one chunk per slot, removing each chunk from its slot's group."""
    runs = [Run(capacity, count)]
    for group in slots:
        filled = []
        for run in runs:
            n_unfilled = run.count
            while n_unfilled and group:
                length = max(group)
                n_assigned = min(n_unfilled, group[length])
                filled.append(run.add(n_assigned, length, 1))
                group -= Counter({length: n_assigned})
                n_unfilled -= n_assigned
            if n_unfilled:
                filled.append(run._replace(count=n_unfilled))
        runs = filled
    return [run for run in runs if run.contents]


def best_fit(runs: list[Run], histogram: dict[int, int], capacity: int) -> list[Run]:
    """Place chunks by best-fit decreasing, opening a new sequence when none has enough capacity.

    The best-fitting sequence remains the best fit until it is full, so runs are filled in bulk.
    """
    runs = sorted(runs)
    for length, n_chunks in sorted(histogram.items(), reverse=True):
        while n_chunks:
            best_index = bisect_left(runs, (length,))
            run = (
                runs.pop(best_index)
                if best_index < len(runs)
                else Run(capacity, n_chunks)
            )
            per_sequence = min(n_chunks, run.room // length)
            count = min(run.count, n_chunks // per_sequence)
            insort(runs, run.add(count, length, per_sequence))
            if run.contents and count < run.count:
                insort(runs, run._replace(count=run.count - count))
            n_chunks -= count * per_sequence
    return runs
