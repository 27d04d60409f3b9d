"""Skew-tolerant helpers for ordering, sampling and selecting rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import LOOKUP_ROWS_PER_SALT, lookup_with_auto_broadcast
from roadlens.sources.scratch import materialize


def hash_position(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in the same group.

    Rows are ordered by ``sort_key``, which must be uniformly distributed over [0, 1), and then by
    ``tiebreakers``. Each group is split into range buckets of ``sort_key`` that are summed
    separately, so a task sees only one bucket of a group, or one subtotal per bucket. The group
    columns must not be null, and ``df`` is read twice.
    """
    num_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_cols = [*group_cols, "_stretch"]
    df = df.withColumn("_stretch", floor(sort_key * num_buckets))

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], *order_cols: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    subtotals = df.groupBy(bucket_cols).agg(F.sum(amount).alias("_sum"))
    offsets = subtotals.select(
        *bucket_cols, sum_preceding(col("_sum"), group_cols, "_stretch").alias("_base")
    )
    total = col("_base") + sum_preceding(amount, bucket_cols, sort_key, *tiebreakers)
    return (
        df.join(offsets, bucket_cols)
        .withColumn(output_col, total)
        .drop("_stretch", "_base")
    )


def sample_per_class(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows per non-null ``label_col`` value.

    Each class is first downsampled by hash to a few times ``max_rows``, which avoids fully sorting
    a large class. The added ``class_size`` column holds the class's row count before sampling.
    """
    sort_key = hash_position(*df.columns)
    class_sizes = (
        df.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(count("*").alias("class_size"))
    )
    with_sizes = lookup_with_auto_broadcast(
        df, materialize(class_sizes), [label_col], "inner"
    )
    downsampled = with_sizes.filter(
        sort_key * col("class_size") < 4 * max_rows
    ).distinct()
    row_num = row_number().over(Window.partitionBy(label_col).orderBy(sort_key))
    return (
        downsampled.withColumn("_turn", row_num)
        .filter(col("_turn") <= max_rows)
        .drop("_turn")
    )


def row_key(*content_cols: str) -> Column:
    """Build a compact key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64(*content_cols).alias("content"))


def repeat_rows(
    df: DataFrame, chunk_size: int | None = LOOKUP_ROWS_PER_SALT
) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``copy`` index.

    Rows with more than ``chunk_size`` copies are split into chunks generated by different tasks,
    which reads ``df`` twice. Pass None to skip this when no row is known to need splitting.
    """
    copies = col("copies")
    ranges = df.filter(copies > 0).withColumns(
        {"_first": lit(0).cast("bigint"), "_end": copies}
    )
    if chunk_size:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        split_ranges = (
            ranges.filter(copies > chunk_size)
            .withColumn(
                "_first", explode(sequence("_first", copies - 1, lit(chunk_size)))
            )
            .withColumn("_end", least(col("_first") + chunk_size, copies))
            .repartition(num_partitions, "_first", "copies")
        )
        ranges = union_by_name(ranges.filter(copies <= chunk_size), split_ranges)
    exploded = ranges.withColumn("copy", explode(sequence("_first", col("_end") - 1)))
    return exploded.drop("copies", "_first", "_end")


def join_documents(keys_df: DataFrame, docs: DataFrame, join_key: Column) -> DataFrame:
    """Replace ``row_key`` in ``keys_df`` with a ``row`` struct holding one matching document.

    The texts are shuffled once, as the join reuses the window's partitioning and sort order. This
    requires comparing keys as strings: stored and computed structs differ in type and would need
    a cast.
    """
    hashable_cols = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    keyed_docs = docs.select(
        join_key.cast("string").alias("row_key"),
        xxhash64(*(f"`{name}`" for name in hashable_cols)).alias("order"),
        struct("*").alias("row"),
    )
    row_num = row_number().over(Window.partitionBy("row_key").orderBy("order"))
    return (
        keyed_docs.withColumn("turn", row_num)
        .filter(col("turn") == 1)
        .join(keys_df.withColumn("row_key", col("row_key").cast("string")), "row_key")
        .drop("row_key", "order", "turn")
    )
