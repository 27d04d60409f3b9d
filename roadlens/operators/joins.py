"""Skew-aware row-level joins that use salting to spread hot keys over many tasks.

A lookup is linear in the row count, so it is only skewed by keys with a large share of the rows,
which a frequent-items sketch finds without shuffling them. A many-to-many join costs the product
of both sides' counts, so there every key is counted exactly. The counts only affect partitioning;
the result matches a plain join. Counting takes an extra pass, so inputs should be scans or
materialized tables.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from roadlens.operators.frames import local_table, union_by_name
from roadlens.operators.ranking import top_k
from roadlens.operators.sketches import estimate_item_counts
from roadlens.sources.scratch import ScratchTable

# Keys with fewer rows than this are not worth salting in a lookup.
LOOKUP_ROWS_PER_SALT = 20_000
# Rows per side in one bucket of a many-to-many join. The output is quadratic in this number.
PAIRING_ROWS_PER_SALT = 1_000
BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """A table's row count and a mapping from each hot key's hash to its salt count."""

    row_count: int
    pieces: dict[int, int]

    def attach(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each key's salt count as ``_pieces``. At most a few keys per task are hot."""
        hot = local_table(
            rows.sparkSession, list(self.pieces.items()), "_hot bigint, _pieces int"
        )
        joined = rows.join(broadcast(hot), xxhash64(*keys) == col("_hot"), "left")
        return joined.fillna(1, "_pieces").drop("_hot")


def _assign_salt(columns: Sequence[Column | str], salt_count_col: str) -> Column:
    """Return an expression for each row's salt.

    Hashing the partition id separates exact duplicates. Unlike a random number, it does not depend
    on row order, so a retried task assigns each row the same salt.
    """
    return pmod(xxhash64(spark_partition_id(), *columns), col(salt_count_col)).cast(
        "int"
    )


def _explode_salts(salt_count_col: str) -> Column:
    """Replicate each row on the other side of the join once per salt value of its key."""
    return explode(sequence(lit(0), col(salt_count_col) - 1))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Reject mismatched key types: they hash differently, so only one side would see a hot key."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Cannot join {key} of type {left_types[key]} to {right_types[key]}"
            )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], piece_rows: int = LOOKUP_ROWS_PER_SALT
) -> HotKeys:
    """Find hot keys and allocate one salt per ``piece_rows`` rows, capped at a few per partition.

    The sketch size scales with the number of shuffle partitions, so it detects every key with more
    than a couple of partitions' worth of rows.
    """
    num_partitions = _get_shuffle_partitions(rows)
    sketch_size = min(max(3 * num_partitions, 700), 1_000_000)
    estimates = estimate_item_counts(rows, xxhash64(*keys), sketch_size)
    candidates = estimates.filter(col("item").isNull() | (col("count") > piece_rows))
    counts = dict(top_k(candidates, sketch_size + 1, "count", "item").collect())
    row_count = counts.pop(None, 0)
    salt_counts = {
        key: min(math.ceil(count / piece_rows), 4 * num_partitions)
        for key, count in counts.items()
    }
    return HotKeys(row_count, salt_counts)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting any hot keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. When ``rows`` is expensive to
    compute, pass the ``hot`` keys of a cheaper table with the same join keys.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    _require_same_key_types(rows, table, keys)
    hot = hot or find_hot_keys(rows, keys)
    if not hot.pieces:
        return rows.join(table, list(keys), how)
    salted = hot.attach(rows, keys).withColumn(
        "_piece", _assign_salt(rows.columns, "_pieces")
    )
    replicated = hot.attach(table, keys).withColumn("_piece", _explode_salts("_pieces"))
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece", "_pieces")


def lookup_with_auto_broadcast(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast-join a table that is usually small, falling back to :func:`lookup` if it is not.

    The table is broadcast if its measured size fits in ``max_bytes``, to avoid shuffling ``rows``.
    """
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= max_bytes:
        return rows.join(broadcast(table), list(keys), how)
    return lookup(rows, table, keys, how)


def _find_skewed_keys(
    keys: Sequence[str], piece_rows: int, **sides: DataFrame
) -> ScratchTable:
    """Return keys with over ``piece_rows`` rows on any side, with their salt count per side."""
    tagged = union_by_name(
        *(rows.select(*keys, lit(1).alias(name)) for name, rows in sides.items())
    )
    max_salts = lit(4 * _get_shuffle_partitions(tagged))
    salt_counts = [
        least(ceil(F.count(name) / piece_rows), max_salts).cast("int") for name in sides
    ]
    salts_per_key = tagged.groupBy(*keys).agg(*salt_counts).toDF(*keys, *sides)
    return ScratchTable(salts_per_key.filter(array_max(array(*sides)) > 1))


def _add_salt(rows: DataFrame, salt_count_col: str, output_col: str) -> DataFrame:
    """Add a salt column that also spreads exact duplicates within the same partition.

    Row ids are assigned after sorting within partitions, so they are stable across task retries.
    """
    sorted_df = rows.sortWithinPartitions(xxhash64(*rows.columns), *rows.columns)
    numbered = sorted_df.withColumn("_number", monotonically_increasing_id())
    return numbered.withColumn(
        output_col, _assign_salt(numbered.columns, salt_count_col)
    ).drop("_number")


def _join_salted_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on the keys and both salts, using a fixed partition count.

    Small inputs can produce a huge output, so Spark must not coalesce partitions by input size.
    """
    join_keys = [*keys, "_across", "_down"]
    num_partitions = _get_shuffle_partitions(left)
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    piece_rows: int = PAIRING_ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join two tables whose join keys may be skewed on either or both sides.

    For a skewed key, each side is salted and then replicated once per salt value of the other
    side. Every pair of rows matches in exactly one bucket, and the buckets run in parallel.
    """
    _require_same_key_types(left, right, keys)
    left = left.dropna(subset=list(keys))
    right = right.dropna(subset=list(keys))
    skewed_keys = _find_skewed_keys(keys, piece_rows, _lefts=left, _rights=right)
    if not skewed_keys.row_count:
        return left.join(right, list(keys))

    def add_salt_counts(rows: DataFrame) -> DataFrame:
        rows = lookup_with_auto_broadcast(rows, skewed_keys.rows, keys).fillna(
            1, ["_lefts", "_rights"]
        )
        return rows.filter("_lefts > 0 AND _rights > 0")

    left = _add_salt(add_salt_counts(left), "_lefts", "_across").withColumn(
        "_down", _explode_salts("_rights")
    )
    right = _add_salt(add_salt_counts(right), "_rights", "_down").withColumn(
        "_across", _explode_salts("_lefts")
    )
    return _join_salted_buckets(left, right, keys).drop(
        "_across", "_down", "_lefts", "_rights"
    )


def join_on_expressions(
    left: DataFrame,
    right: DataFrame,
    key_pairs: Sequence[tuple[Column, Column]],
    piece_rows: int = PAIRING_ROWS_PER_SALT,
) -> DataFrame:
    """Equi-join on the (left, right) expressions in ``key_pairs``, using :func:`join_many_to_many`.

    All columns of both sides are kept, including those used in the keys, so names must not overlap.
    """
    if shared := set(left.columns) & set(right.columns):
        raise ValueError(f"Both sides have the columns {sorted(shared)}")
    keys = [f"_key_{index}" for index in range(len(key_pairs))]
    sides = [
        rows.withColumns(dict(zip(keys, expressions, strict=True)))
        for rows, expressions in zip((left, right), zip(*key_pairs), strict=True)
    ]
    return join_many_to_many(*sides, keys, piece_rows).drop(*keys)


def generate_unordered_pairs(
    rows: DataFrame, key: str, item_col: str, piece_rows: int = PAIRING_ROWS_PER_SALT
) -> DataFrame:
    """Return each pair of a key's distinct items once, with ``<item_col>_a`` < ``<item_col>_b``.

    Items of a skewed key are salted, and only the upper triangle of the salt matrix is joined.
    """
    rows = rows.select(key, item_col).dropna()
    skewed_keys = _find_skewed_keys([key], piece_rows, _pieces=rows)
    with_salt_counts = lookup_with_auto_broadcast(rows, skewed_keys.rows, [key]).fillna(
        1, "_pieces"
    )
    salt = pmod(xxhash64(item_col), col("_pieces")).cast("int")
    upper_salts = sequence(salt, col("_pieces") - 1)
    lower_salts = sequence(lit(0), salt)
    left = with_salt_counts.select(key, item_col, salt, explode(upper_salts)).toDF(
        key, "_a", "_across", "_down"
    )
    right = with_salt_counts.select(key, item_col, explode(lower_salts), salt).toDF(
        key, "_b", "_across", "_down"
    )
    pairs = _join_salted_buckets(left, right, [key]).filter(
        "_across < _down OR _a < _b"
    )
    pair_cols = least("_a", "_b").alias(f"{item_col}_a"), greatest("_a", "_b").alias(
        f"{item_col}_b"
    )
    return pairs.select(key, *pair_cols)
