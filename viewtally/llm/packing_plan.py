"""Plan sequence packing from a length histogram alone, so that the cost does not grow with the corpus.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Patterns of a few
lengths that fill a sequence are enumerated, and non-negative least squares fits their repeat counts.
The residual pieces are packed by both subset sum and best-fit decreasing, and the result with the
fewest sequences is used.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 128
PATTERN_PIECES = 4


class Layout(NamedTuple):
    """A layout shared by `repeats` sequences, given as `runs` of (piece length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(
    histogram: np.ndarray,
    num_classes: int = LENGTH_CLASSES,
    max_pieces: int = PATTERN_PIECES,
) -> list[Layout]:
    """Return layouts with exactly `histogram[n]` slots of each length n; the last index is the sequence capacity.

    Patterns have up to `max_pieces` pieces, with lengths quantized to `num_classes` steps. At single-token
    resolution there would be hundreds of millions of patterns, and most repeat counts would round to zero.
    """
    capacity = len(histogram) - 1
    available = histogram.astype(np.int64)
    num_classes = min(num_classes, capacity)
    class_of = np.rint(np.arange(capacity + 1) * num_classes / capacity).astype(int)
    layouts = []
    for pattern, repeats in fit_patterns(np.bincount(class_of, available), max_pieces):
        layouts += _allocate_pattern(pattern, repeats, available, class_of)
    residuals = (
        _pack_by_subset_sum(available),
        _pack_by_subset_sum(available, commonest=True),
        _pack_best_fit_decreasing(available),
    )
    return layouts + min(
        residuals, key=lambda packed: sum(layout.repeats for layout in packed)
    )


def fit_patterns(
    demand: np.ndarray, max_pieces: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return patterns of length classes that sum to the last class, with rounded repeat counts approximating `demand`."""
    capacity = len(demand) - 1
    patterns = list(_partitions(capacity, max_pieces, capacity))
    usage = np.zeros((capacity + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        for length_class in pattern:
            usage[length_class, column] += 1
    # Weight long pieces more heavily, since leftover short ones still fit into gaps.
    weights = np.sqrt(np.arange(capacity + 1) / capacity)
    repeats = np.rint(
        non_negative_least_squares(usage * weights[:, None], demand * weights)
    )
    return [
        (patterns[column], int(repeats[column])) for column in np.flatnonzero(repeats)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method, which uses no more columns than there are rows."""
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    norms = np.linalg.norm(matrix, axis=0)
    tolerance = 1e-9 * np.linalg.norm(target)
    for _ in range(10 * len(target)):
        neg_gradient = (target - matrix[:, active] @ solution[active]) @ matrix / norms
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        while (trial := np.linalg.lstsq(matrix[:, active], target)[0]).min() < 0:
            current = solution[active]
            infeasible = np.flatnonzero(trial < 0)
            steps = current[infeasible] / (current[infeasible] - trial[infeasible])
            solution[active] = np.maximum(current + steps.min() * (trial - current), 0)
            solution[active[infeasible[steps.argmin()]]] = 0
            active = np.delete(active, infeasible[steps.argmin()])
        solution[active] = trial
    return solution


def _partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of `total` as descending tuples of at most `max_parts` values up to `max_value`."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in _partitions(total - first, max_parts - 1, first):
            yield first, *rest


def _allocate_pattern(
    pattern: tuple[int, ...], repeats: int, available: np.ndarray, class_of: np.ndarray
) -> Iterator[Layout]:
    """Allocate actual lengths from `available` to a pattern, for as long as they fill sequences exactly."""
    while repeats and (
        lengths := _find_exact_fill(pattern, len(available) - 1, available, class_of)
    ):
        layout = _allocate_sequences(lengths, repeats, available)
        repeats -= layout.repeats
        yield layout


def _allocate_sequences(
    lengths: list[int], max_repeats: int, available: np.ndarray
) -> Layout:
    """Allocate as many sequences of `lengths` as possible, up to `max_repeats`, decrementing `available` in place."""
    length_counts = Counter(lengths)
    repeats = min(
        max_repeats,
        *(int(available[length]) // count for length, count in length_counts.items()),
    )
    for length, count in length_counts.items():
        available[length] -= count * repeats
    return Layout(tuple(length_counts.items()), repeats)


def _find_exact_fill(
    pattern: tuple[int, ...], capacity: int, available: np.ndarray, class_of: np.ndarray
) -> list[int]:
    """Return available lengths that sum to `capacity`, or an empty list. The last length may fall outside its class."""
    if len(pattern) == 1:
        return [capacity] if available[capacity] else []
    lengths = np.flatnonzero(
        (class_of[:capacity] == pattern[0]) & (available[:capacity] > 0)
    )[::-1].tolist()
    # The last two pieces give enough flexibility, so the earlier ones need no exhaustive search.
    for length in (
        lengths if len(pattern) == 2 else lengths[:: max(1, len(lengths) // 3)]
    ):
        available[length] -= 1
        rest = _find_exact_fill(pattern[1:], capacity - length, available, class_of)
        available[length] += 1
        if rest:
            return [length, *rest]
    return []


def _pack_by_subset_sum(available: np.ndarray, commonest: bool = False) -> list[Layout]:
    """Start each sequence with the longest remaining piece, then fill it as fully as possible by subset sum."""
    available, layouts = available.copy(), []
    while available.any():
        longest = int(np.flatnonzero(available)[-1])
        remaining = available.copy()
        remaining[longest] -= 1
        lengths = [
            longest,
            *_max_subset_sum(remaining, len(available) - 1 - longest, commonest),
        ]
        layouts.append(_allocate_sequences(lengths, int(available[longest]), available))
    return layouts


def _max_subset_sum(available: np.ndarray, capacity: int, commonest: bool) -> list[int]:
    """Return the available lengths with the largest sum that does not exceed `capacity`.

    By default the longest pieces are preferred, which saves short ones for small gaps. With `commonest`,
    the most frequent lengths are preferred, which preserves a mix of lengths for the final sequences.
    """
    lengths = np.flatnonzero(available[: capacity + 1])[::-1]
    if commonest:
        lengths = lengths[np.argsort(-available[lengths], kind="stable")]
    candidates = np.repeat(
        lengths, np.minimum(available[lengths], capacity // lengths)
    ).tolist()
    # Bit n of reachable[k] is set if some subset of the first k pieces leaves n tokens free.
    reachable = [1 << capacity]
    for length in candidates:
        reachable.append(reachable[-1] | reachable[-1] >> length)
        if reachable[-1] & 1:
            break
    selected = []
    gap = (reachable[-1] & -reachable[-1]).bit_length() - 1
    for i in reversed(range(len(reachable) - 1)):
        if not reachable[i] >> gap & 1:
            selected.append(candidates[i])
            gap += candidates[i]
    return selected


def _pack_best_fit_decreasing(available: np.ndarray) -> list[Layout]:
    """Place each piece, longest first, in the sequence where it leaves the least free space."""
    capacity = len(available) - 1
    layouts_by_gap: dict[int, list[Layout]] = defaultdict(list)
    gaps: list[int] = []

    def add_layout(layout: Layout) -> None:
        if layout.repeats and layout.runs:
            gap = capacity - sum(length * count for length, count in layout.runs)
            layouts_by_gap[gap].append(layout)
            insort(gaps, gap)

    for length in np.flatnonzero(available)[::-1].tolist():
        remaining = int(available[length])
        while remaining:
            if (best_fit := bisect_left(gaps, length)) < len(gaps):
                gap = gaps.pop(best_fit)
                runs, repeats = layouts_by_gap[gap].pop()
            else:
                gap, runs, repeats = capacity, (), remaining
            per_sequence = min(gap // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            add_layout(Layout((*runs, (length, per_sequence)), num_filled))
            add_layout(Layout(runs, repeats - num_filled))
            remaining -= per_sequence * num_filled
    return [layout for gap in sorted(layouts_by_gap) for layout in layouts_by_gap[gap]]
