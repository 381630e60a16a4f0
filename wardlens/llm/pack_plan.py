"""Plan sequence packing from a histogram of chunk lengths (Krell et al., 2021).

All patterns of up to three lengths that fill a sequence are enumerated, and their repeat counts are fitted to
the histogram by non-negative least squares. The counts are rounded, and the remaining chunks are packed by
best-fit decreasing. Time and memory depend on the capacity, not on the number of chunks.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# Lengths are binned for larger capacities, since the pattern count is quadratic in the number of length classes.
MAX_LENGTH_CLASSES = 1024

_ROUNDING_THRESHOLDS = (0.1, 0.5, 0.9)
_PRICING_STEPS = 40
_GRADIENT_STEPS = 150
_MIN_GAIN = 0.05


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per length pattern, using every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length ``n``, from 0 to the capacity. ``histogram[0]`` must be 0.
    """
    capacity = len(histogram) - 1
    bin_width = math.ceil(capacity / MAX_LENGTH_CLASSES)
    num_bins = capacity // bin_width
    binned_histogram = np.bincount(-(-np.arange(capacity + 1) // bin_width), histogram)[
        : num_bins + 1
    ]
    patterns = full_patterns(num_bins)
    repeats = fit_repeats(patterns, binned_histogram)
    plans = (
        _round_to_plan(patterns * bin_width, repeats, threshold, histogram, bin_width)
        for threshold in _ROUNDING_THRESHOLDS
    )
    return min(plans, key=Counter.total)


def full_patterns(capacity: int) -> np.ndarray:
    """Enumerate all descending length triples that sum to ``capacity``, longest first; 0 marks an unused slot."""
    first, second = np.mgrid[capacity:0:-1, capacity // 2 : -1 : -1].reshape(2, -1)
    third = capacity - first - second
    return np.column_stack([first, second, third])[
        (first >= second) & (second >= third) & (third >= 0)
    ]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Column generation starts from the patterns of one or two chunks and iteratively adds those that reduce the
    error fastest. The solution is sparse, so the rounding loss is small.
    """
    repeats = np.zeros(len(patterns))
    active_set = np.flatnonzero(patterns[:, 2] == 0)
    for _ in range(_PRICING_STEPS):
        repeats[active_set] = _projected_gradient_descent(
            patterns[active_set], repeats[active_set], histogram
        )
        support = np.flatnonzero(repeats)
        gains = _histogram_residual(patterns[support], repeats[support], histogram)[
            patterns
        ] @ np.ones(3)
        candidates = np.flatnonzero(gains > max(_MIN_GAIN, gains.max() / 4))
        if not len(candidates):
            break
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        _, first_indices = np.unique(
            patterns[candidates].astype(np.int16), return_index=True
        )
        active_set = np.union1d(support, candidates[first_indices // 3])
    return repeats


def _histogram_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), np.repeat(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, limiting each pattern's step size by its overlap with the others."""
    length_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_size = 1 / length_counts[patterns].sum(axis=1)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        neg_gradient = _histogram_residual(patterns, lookahead, histogram)[
            patterns
        ] @ np.ones(3)
        previous = repeats
        repeats = np.maximum(lookahead + step_size * neg_gradient, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _round_to_plan(
    patterns: np.ndarray,
    repeats: np.ndarray,
    threshold: float,
    histogram: np.ndarray,
    bin_width: int,
) -> Counter:
    """Round the repeat counts to an integer plan and pack the remaining chunks by best fit.

    Integer parts are allocated first. Fractions of at least ``threshold`` are rounded up while chunks remain.
    """
    remaining, plan = histogram.tolist(), Counter()
    fractions, integer_parts = np.modf(repeats)
    rounded_up = np.flatnonzero(fractions >= threshold)
    allocations = [
        (pattern_index, int(integer_parts[pattern_index]))
        for pattern_index in np.flatnonzero(integer_parts)
    ]
    allocations += [
        (pattern_index, 1)
        for pattern_index in rounded_up[
            np.argsort(-fractions[rounded_up], kind="stable")
        ]
    ]
    for pattern_index, pending_repeats in allocations:
        slots = [
            range(slot, slot - bin_width, -1)
            for slot in patterns[pattern_index].tolist()
            if slot
        ]
        while pending_repeats:
            pattern = tuple(max(slot, key=remaining.__getitem__) for slot in slots)
            count = min(
                pending_repeats,
                *(remaining[length] // pattern.count(length) for length in pattern),
            )
            if not count:
                break
            plan[pattern] += count
            pending_repeats -= count
            for length in pattern:
                remaining[length] -= count
    return _pack_best_fit(plan, remaining)


def _pack_best_fit(plan: Counter[Pattern], remaining: list[int]) -> Counter[Pattern]:
    """Pack the remaining chunks by best-fit decreasing, updating identical sequences in bulk."""
    capacity = len(remaining) - 1
    by_free_space = sorted(
        (capacity - sum(pattern), pattern, count) for pattern, count in plan.items()
    )
    by_free_space.append((capacity, (), math.inf))
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, pattern, count = by_free_space.pop(
                bisect.bisect_left(by_free_space, (length,))
            )
            per_sequence = min(free_space // length, remaining[length])
            num_filled = min(count, remaining[length] // per_sequence)
            remaining[length] -= per_sequence * num_filled
            bisect.insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                bisect.insort(by_free_space, (free_space, pattern, count - num_filled))
    packed = Counter()
    for _, pattern, count in by_free_space[:-1]:
        packed[pattern] += count
    return packed
