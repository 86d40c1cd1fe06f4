"""Plan sequence packing using only the histogram of piece lengths (Krell et al., 2021).

A plan maps a *pattern* (the piece lengths in one sequence) to the number of sequences that use it. The plan's size
is bounded by the window size, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

# Limits for the least-squares problem: the number of buckets lengths are rounded up into, and pieces per pattern.
LENGTH_CLASSES = 256
MAX_PACKING_DEPTH = 3


def plan_sequences(histogram: Mapping[int, int], window: int) -> Counter[Pattern]:
    """Return a packing plan that uses each length exactly as often as it occurs in ``histogram``."""
    available = Counter(histogram)
    if any(not 0 < length <= window for length in available):
        raise ValueError(f"Lengths must lie between 1 and {window}.")
    return _best_fit_decreasing(
        _solve_nnls_patterns(available, window), available, window
    )


def fill_gaps(
    plan: Counter[Pattern], window: int, max_padding: float
) -> tuple[Counter[Pattern], Counter[Pattern]]:
    """Reduce the padding ratio to at most ``max_padding``, allowing for one extra sequence.

    Removes as few of the least-filled sequences as needed and moves their pieces into the largest gaps in the
    others, splitting pieces that do not fit. Returns the new plan and a mapping from fragment lengths to the number
    of pieces to split that way.
    """
    total_tokens = sum(sum(pattern) * count for pattern, count in plan.items())
    surplus = plan.total() - int(total_tokens / (1 - max_padding) / window) - 1
    groups = sorted(
        (window - sum(pattern), pattern, count) for pattern, count in plan.items()
    )

    def pop_least_filled(requested: int) -> tuple[int, Pattern, int]:
        free_space, pattern, count = groups.pop()
        if count > requested:
            groups.append((free_space, pattern, count - requested))
        return free_space, pattern, min(count, requested)

    unassigned = []
    splits = Counter()
    new_plan = Counter()
    while surplus > 0:
        _, pattern, count = pop_least_filled(surplus)
        unassigned = unassigned + [(length, (), count) for length in pattern]
        surplus = surplus - count
    unassigned.sort()
    while unassigned:
        remainder, fragments, requested = unassigned.pop()
        free_space, pattern, count = pop_least_filled(requested)
        if count < requested:
            unassigned.append((remainder, fragments, requested - count))
        insort(
            groups,
            (
                max(free_space - remainder, 0),
                (*pattern, min(free_space, remainder)),
                count,
            ),
        )
        if free_space < remainder:
            unassigned.append((remainder - free_space, (*fragments, free_space), count))
        elif fragments:
            splits[*fragments, remainder] += count
    for _, pattern, count in groups:
        new_plan[tuple(sorted(pattern, reverse=True))] += count
    return new_plan, splits


def integer_partitions(total: int, max_depth: int, max_value: int) -> Iterator[Pattern]:
    """Yield all non-increasing tuples of at most ``max_depth`` integers from 1 to ``max_value`` that sum to ``total``."""
    if total == 0:
        yield ()
    elif max_depth:
        for first in range(min(total, max_value), (total - 1) // max_depth, -1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, max_depth - 1, first)
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``|matrix @ x - target|``, using the Lawson-Hanson active-set method.

    The solution has no more non-zero entries than ``matrix`` has rows, so rounding it introduces little error.
    """
    passive_set = np.empty(0, int)
    values = np.empty(0)
    tolerance = 1e-9 * np.abs(matrix.T @ target).max()
    for _ in range(10 * len(target)):
        gradient = (target - matrix[:, passive_set] @ values) @ matrix
        gradient[passive_set] = 0
        if gradient.max() <= tolerance or len(passive_set) == len(target):
            break
        passive_set = np.append(passive_set, gradient.argmax())
        values = np.append(values, 0)
        while True:
            columns = matrix[:, passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if not len(negative := np.flatnonzero(unconstrained < 0)):
                break
            steps = values[negative] / (values[negative] - unconstrained[negative])
            blocking = negative[steps.argmin()]
            passive_set = np.delete(passive_set, blocking)
            values = np.delete(
                values + steps.min() * (unconstrained - values), blocking
            )
        values = unconstrained
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = values
    return solution


def _solve_nnls_patterns(available: Counter[int], window: int) -> Counter[Pattern]:
    """Build full sequences from the rounded NNLS solution while pieces remain, decrementing ``available`` in place."""
    num_buckets = min(LENGTH_CLASSES, window)
    lengths_by_bucket = defaultdict(list)
    for length in sorted(available, reverse=True):
        lengths_by_bucket[-(-length * num_buckets // window)].append(length)
    strategies = [
        sizes
        for sizes in integer_partitions(num_buckets, MAX_PACKING_DEPTH, num_buckets)
        if lengths_by_bucket.keys() >= set(sizes)
    ]
    plan: Counter[Pattern] = Counter()
    if not strategies:
        return plan
    buckets = np.array(sorted(lengths_by_bucket))
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=num_buckets + 1)[buckets] for sizes in strategies]
    ).T
    counts = np.array(
        [
            sum(available[length] for length in lengths_by_bucket[size])
            for size in buckets
        ]
    )
    # Weight by length, because a long leftover piece wastes more space than a short one.
    weights = buckets / num_buckets
    repeats = np.rint(
        nonnegative_least_squares(packing_matrix * weights[:, None], counts * weights)
    ).astype(np.int64)
    for index in np.argsort(-repeats, kind="stable"):
        remaining = int(repeats[index])
        while remaining and (
            pattern := _take_longest_available(
                [lengths_by_bucket[size] for size in strategies[index]], available
            )
        ):
            num_sequences = min(
                remaining,
                *(available[length] // pattern.count(length) for length in pattern),
            )
            for length in pattern:
                available[length] -= num_sequences
            plan[pattern] += num_sequences
            remaining -= num_sequences
    return plan


def _take_longest_available(
    lengths_per_slot: list[list[int]], available: Counter[int]
) -> Pattern | None:
    pattern: list[int] = []
    for lengths in lengths_per_slot:
        if not (
            candidates := [
                length
                for length in lengths
                if available[length] > pattern.count(length)
            ]
        ):
            return None
        pattern.append(candidates[0])
    return tuple(pattern)


def _best_fit_decreasing(
    plan: Counter[Pattern], available: Counter[int], window: int
) -> Counter[Pattern]:
    """Add the remaining pieces, longest first, each to the fullest sequence that has room for it."""
    groups = sorted(
        (window - sum(pattern), pattern, count)
        for pattern, count in [*plan.items(), ((), available.total())]
    )
    for length, remaining in sorted(available.items(), reverse=True):
        while remaining:
            free_space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, pattern, count - num_filled))
            remaining -= num_filled * per_sequence
    new_plan: Counter[Pattern] = Counter()
    for _, pattern, count in groups:
        if pattern:
            new_plan[tuple(sorted(pattern, reverse=True))] += count
    return new_plan
