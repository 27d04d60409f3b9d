"""Bloom filters that split rows by key at scan time, so only candidate rows need a shuffle.

A filter is a table of bit masks whose size is bounded, so it can always be broadcast. It has no
false negatives, and its false positive rate is under 1% with four million keys. The candidate rows
must therefore still go through an exact join or aggregation. Inputs are read more than once, so
they should be scans or materialized tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from roadlens.sources.scratch import materialize

# Maximum number of 64-bit words in a filter. Together with their indexes they take 16 MB.
BLOOM_FILTER_WORDS = 2**20


def _word(words: int) -> Column:
    """Return the index of the filter word that ``_hash`` maps to."""
    return col("_hash").bitwiseAND(words - 1)


def _bit_mask() -> Column:
    """Return a mask of the four bit positions derived from the upper bits of ``_hash``."""
    positions = (
        shiftright("_hash", shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A materialized Bloom filter over the ``keys`` columns."""

    keys: Sequence[str]
    masks: DataFrame
    words: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        Matching is null-safe. The key columns must have the types the filter was built from.
        """
        hashed = rows.withColumn("_hash", xxhash64(*self.keys))
        joined = hashed.join(
            broadcast(self.masks), _word(self.words) == col("_word"), "left"
        )
        might_contain = col("_mask").bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
        temp_cols = "_hash", "_word", "_mask"
        return joined.filter(might_contain).drop(*temp_cols), joined.filter(
            ~might_contain
        ).drop(*temp_cols)


def _build_filter_from_hashes(
    hashes: DataFrame, keys: Sequence[str], words: int
) -> BloomFilter:
    masks = hashes.groupBy(_word(words).alias("_word")).agg(
        bit_or(_bit_mask()).alias("_mask")
    )
    return BloomFilter(keys, materialize(masks), words)


def sieve_of_keys(
    rows: DataFrame, keys: Sequence[str], words: int = BLOOM_FILTER_WORDS
) -> BloomFilter:
    """Build a Bloom filter of all keys in ``rows``."""
    return _build_filter_from_hashes(
        rows.select(xxhash64(*keys).alias("_hash")), keys, words
    )


def sieve_of_repeats(
    rows: DataFrame, keys: Sequence[str], words: int = BLOOM_FILTER_WORDS
) -> BloomFilter:
    """Build a Bloom filter of the duplicate keys in ``rows``. Only key hashes are shuffled."""
    counts = rows.groupBy(xxhash64(*keys).alias("_hash")).count()
    return _build_filter_from_hashes(counts.filter(col("count") > 1), keys, words)
