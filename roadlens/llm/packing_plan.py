"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fits into one sequence. The configuration linear
program (Gilmore and Gomory, 1961) determines how often to use each one to cover all lengths with
the fewest sequences. Its size depends only on the capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]
# The contents of a sequence, as ordered (length, copies) pairs, and the number of such sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]

# Maximum fraction of any size's demand covered in one iteration.
_STEP = 1 / 12
# A size's weight decays by a factor of exp(-_RATE) as its full demand is covered.
_RATE = 2.0
# Percent reduction in configuration usage per percent that rounded sizes overstate the lengths.
_HELD_BACK = 3


def solve_knapsack(values: np.ndarray) -> Configuration:
    """Return the highest-value multiset of sizes that fits, using the unbounded knapsack DP.

    ``values[size]`` is the value of an item of that size, and the last index is the capacity.
    """
    capacity = len(values) - 1
    best = np.zeros(capacity + 1)
    last_added = np.zeros(capacity + 1, int)
    for size, value in enumerate(values.tolist()):
        if value <= best[size]:
            continue
        copies = 1
        while (total_size := copies * size) <= capacity:
            candidate = best[:-total_size] + copies * value
            last_added[total_size:][candidate > best[total_size:]] = size
            np.maximum(best[total_size:], candidate, out=best[total_size:])
            copies *= 2
    sizes, free_space = [], capacity
    while size := int(last_added[free_space]):
        sizes.append(size)
        free_space -= size
    return tuple(sorted(sizes, reverse=True))


def solve_configuration_program(demand: np.ndarray) -> dict[Configuration, float]:
    """Find fractional configuration usage that covers ``demand[size]``, by multiplicative weights.

    Each weight is initialized to its size. Every iteration adds a small amount of the
    highest-weight configuration, then decays the weights of its sizes according to the fraction
    of their demand it covered, which progressively prioritizes under-covered sizes.
    """
    remaining = demand.astype(float)
    weights = np.arange(len(demand), dtype=float) * (demand > 0)
    usage: dict[Configuration, float] = defaultdict(float)
    while weights.any():
        configuration = solve_knapsack(weights)
        sizes, copies = np.unique(configuration, return_counts=True)
        amount = (np.minimum(_STEP * demand[sizes], remaining[sizes]) / copies).min()
        usage[configuration] += amount
        remaining[sizes] -= amount * copies
        weights[sizes] *= np.exp(-_RATE * amount * copies / demand[sizes])
        weights[remaining <= 1e-12 * demand] = 0
    return usage


def _round_down(
    usage: Mapping[Configuration, float],
    remaining: Counter,
    bucket_width: int,
    capacity: int,
) -> list[Pattern]:
    """Round usage down to whole sequences, subtracting the packed pieces from ``remaining``.

    Actual lengths can be shorter than their rounded sizes, so usage is scaled down slightly to
    reclaim that slack. Each configuration's last slot, and any slot up to a quarter of the
    capacity, is also left open for pieces that may be longer than planned.
    """
    planned_tokens = bucket_width * sum(
        sum(configuration) * amount for configuration, amount in usage.items()
    )
    actual_tokens = sum(length * count for length, count in remaining.items())
    scale = min(1, actual_tokens / max(planned_tokens, 1)) ** _HELD_BACK
    patterns = []
    for configuration, amount in sorted(usage.items(), reverse=True):
        num_pending = int(amount * scale + 1e-6)
        fixed_sizes = [
            n
            for n in configuration[:-1] or configuration
            if 4 * n * bucket_width > capacity
        ]
        while num_pending:
            contents: Counter = Counter()
            for size in fixed_sizes:
                lengths = range(size * bucket_width, (size - 1) * bucket_width, -1)
                contents.update([n for n in lengths if remaining[n] > contents[n]][:1])
            if not contents:
                break
            count = min(
                num_pending,
                *(remaining[length] // copies for length, copies in contents.items()),
            )
            remaining.subtract(
                {length: count * copies for length, copies in contents.items()}
            )
            patterns.append((tuple(contents.items()), count))
            num_pending -= count
    return patterns


def _best_fit_remaining(
    patterns: list[Pattern], remaining: Counter, capacity: int
) -> list[Pattern]:
    """Pack the ``remaining`` pieces using best-fit decreasing, adding sequences as needed."""

    def get_free_space(pattern: Pattern) -> int:
        return capacity - sum(length * copies for length, copies in pattern[0])

    patterns = sorted([*patterns, ((), remaining.total())], key=get_free_space)
    for length, num_pieces in sorted(remaining.items(), reverse=True):
        while num_pieces:
            contents, count = best_fit = patterns.pop(
                bisect_left(patterns, length, key=get_free_space)
            )
            copies = min(get_free_space(best_fit) // length, num_pieces)
            num_filled = min(count, num_pieces // copies)
            insort(
                patterns,
                ((*contents, (length, copies)), num_filled),
                key=get_free_space,
            )
            if num_filled < count:
                insort(patterns, (contents, count - num_filled), key=get_free_space)
            num_pieces -= num_filled * copies
    return [pattern for pattern in patterns if pattern[0]]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_buckets: int = 128
) -> list[Pattern]:
    """Return packing patterns that hold exactly ``histogram[length]`` pieces of each length.

    For the linear program, lengths are rounded up to at most ``max_buckets`` equally spaced sizes.
    Its solution is rounded down, and the remaining pieces fill the gaps by best fit.
    """
    bucket_width = -(-capacity // max_buckets)
    demand = np.zeros(capacity // bucket_width + 1, np.int64)
    for length, count in histogram.items():
        if (size := -(-length // bucket_width)) < len(demand):
            demand[size] += count
    remaining = Counter(histogram)
    patterns = _round_down(
        solve_configuration_program(demand), remaining, bucket_width, capacity
    )
    return _best_fit_remaining(patterns, remaining, capacity)
