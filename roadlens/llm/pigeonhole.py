"""Plan a Hamming-distance search using the general pigeonhole principle (Qin et al., 2018).

The 64 bits are split into partitions, each with an exclusive search *radius* (its threshold plus
one). If the radii sum to ``max_distance + 1``, two fingerprints within ``max_distance`` differ in
fewer bits than the radius in at least one partition. Any such allocation is exact, so each
fingerprint uses the one with the fewest expected candidates, and skips a partition where its value
is a hot key by assigning it radius 0.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

BITS = 64
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 50
# Values are counted exactly on slices of at most this many bits.
_SLICE_BITS = 16


def bits_of(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant first."""
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def mask_of(bits: Sequence[int]) -> int:
    """Return the signed 64-bit mask with the given bits set."""
    return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)


def _slice_values(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values that differ from a given one in fewer than ``radius`` bits."""
    return sum(math.comb(width, distance) for distance in range(radius))


@dataclass(frozen=True)
class Partition:
    """A subset of the fingerprint bits, split into slices.

    ``shares[i][d, v]`` is the fraction of all fingerprints whose slice ``i`` is at Hamming
    distance ``d`` from ``v``.
    """

    slices: list[list[int]]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for bits in self.slices for bit in bits]

    def flips(self, radius: int) -> np.ndarray:
        """Return every mask that flips fewer than ``radius`` of this partition's bits."""
        bit_subsets = (
            bits for count in range(radius) for bits in combinations(self.bits, count)
        )
        return np.array([mask_of(bits) for bits in bit_subsets], np.int64)

    def costs(self, fingerprints: np.ndarray, corpus_size: int) -> np.ndarray:
        """Estimate probe plus candidate cost by radius and fingerprint, assuming independent slices."""
        max_radius = len(self.shares[0])
        cdf = np.ones((max_radius + 1, len(fingerprints)))
        cdf[0] = 0
        for bits, shares in zip(self.slices, self.shares):
            pmf = shares[:, _slice_values(fingerprints, bits)]
            cdf = np.array(
                [(pmf[:r] * cdf[r:0:-1]).sum(axis=0) for r in range(max_radius + 1)]
            )
        probes = [
            [float(_hamming_ball_size(len(self.bits), radius))]
            for radius in range(max_radius + 1)
        ]
        return _PROBE_COST * np.array(probes) + corpus_size * cdf


def allocate_radii(costs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Find the minimum-cost radius per partition and fingerprint by dynamic programming.

    ``costs[p][r, f]`` is the cost of radius ``r`` for partition ``p`` and fingerprint ``f``. Each
    fingerprint's radii sum to the maximum ``r``.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1]
            for budget in range(len(min_costs))
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(min_costs.shape[1], len(min_costs) - 1)
    radii = []
    for choice in reversed(choices):
        radii.append(choice[remaining, np.arange(len(remaining))])
        remaining = remaining - radii[-1]
    return [remaining, *reversed(radii)]


def partition_widths(corpus_size: int, max_distance: int) -> list[int]:
    """Return the near-equal widths that minimize cost for uniformly distributed fingerprints.

    A larger corpus gets fewer and wider partitions, trading candidates for probes.
    """

    def split_evenly(total: int, num_parts: int) -> list[int]:
        return [(total + part) // num_parts for part in range(num_parts)]

    def estimate_cost(num_parts: int) -> float:
        plan = zip(
            split_evenly(BITS, num_parts), split_evenly(max_distance + 1, num_parts)
        )
        return sum(
            _hamming_ball_size(width, radius) * (_PROBE_COST + corpus_size / 2**width)
            for width, radius in plan
        )

    return split_evenly(BITS, min(range(1, max_distance + 2), key=estimate_cost))


def group_correlated_bits(
    correlation: np.ndarray, widths: Sequence[int]
) -> list[list[int]]:
    """Greedily fill each partition with the bits most correlated with those already in it.

    This concentrates the skew in a few partitions, which the radius allocation can then avoid.
    """
    unassigned, groups = list(range(BITS)), []
    for width in widths:
        group: list[int] = []
        while len(group) < width:
            affinity = np.abs(correlation[np.ix_(unassigned, group or unassigned)]).sum(
                axis=1
            )
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(group)
    return groups


def _bit_correlation(fingerprints: DataFrame, corpus_size: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((BITS, BITS))
        for batch in batches:
            bits = bits_of(batch["fingerprint"].to_numpy()).astype(float)
            pair_counts += bits.T @ bits
        yield pa.record_batch({"bit": range(BITS), "n": list(pair_counts)})

    sums = array(*(F.sum(col("n")[other_bit]) for other_bit in range(BITS)))
    counts_df = (
        fingerprints.mapInArrow(count_bit_pairs, "bit bigint, n array<double>")
        .groupBy("bit")
        .agg(sums)
    )
    joint_probs = (
        np.array([counts for _, counts in sorted(counts_df.collect())]) / corpus_size
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    return covariance / np.outer(stddev, stddev)


def _shares_by_distance(shares: np.ndarray, max_distance: int) -> np.ndarray:
    """Convert per-value shares into the total share at each Hamming distance from each value."""
    table = np.zeros((max_distance + 1, len(shares)), np.float32)
    values = np.arange(len(shares))
    table[0] = shares
    for bit in range(len(shares).bit_length() - 1):
        table[1:] += table[:-1, values ^ 2**bit]
    return table


def plan_partitions(
    fingerprints: DataFrame, corpus_size: int, max_distance: int
) -> list[Partition]:
    """Fit bit partitions to all ``corpus_size`` fingerprints using bounded-size aggregates."""
    widths = partition_widths(corpus_size, max_distance)
    partition_slices = [
        [
            part.tolist()
            for part in np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))
        ]
        for bits in group_correlated_bits(
            _bit_correlation(fingerprints, corpus_size), widths
        )
    ]
    masks = lit([mask_of(bits) for slices in partition_slices for bits in slices]).cast(
        "array<bigint>"
    )
    value_counts = (
        fingerprints.withColumn("mask", explode(masks))
        .groupBy("mask", expr("fingerprint & mask"))
        .count()
        .toArrow()
    )
    mask, value, count = (column.to_numpy() for column in value_counts.columns)

    def compute_shares(bits: list[int]) -> np.ndarray:
        in_slice = mask == mask_of(bits)
        counts = np.bincount(
            _slice_values(value[in_slice], bits), count[in_slice], 2 ** len(bits)
        )
        return _shares_by_distance(counts / corpus_size, max_distance)

    return [
        Partition(slices, [compute_shares(bits) for bits in slices])
        for slices in partition_slices
    ]
