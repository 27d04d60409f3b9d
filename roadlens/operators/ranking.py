"""Deterministic rankings.

Rows are ordered by measure descending, with ties broken by label in code-point order. Nulls sort
last in both columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    dense_rank,
    desc_nulls_last,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from roadlens.sources.scratch import checkpoint


def rank_order(measure_col: str, label_col: str) -> list[Column]:
    """Return the sort order for a ranking: measure descending, then label ascending."""
    return [desc_nulls_last(measure_col), asc_nulls_last(label_col)]


def top_k(df: DataFrame, k: int, measure_col: str, label_col: str) -> DataFrame:
    """Return the top ``k`` rows in rank order. Each task emits only its local top ``k``."""
    return df.orderBy(rank_order(measure_col, label_col)).limit(k)


def rank_slice(
    df: DataFrame, first: int, last: int, measure_col: str, label_col: str
) -> DataFrame:
    """Return the rows ranked ``first`` to ``last`` (1-based, inclusive), in rank order."""
    if not 1 <= first <= last:
        raise ValueError(
            f"Positions must satisfy 1 <= first <= last, not {first} and {last}"
        )
    return (
        df.orderBy(rank_order(measure_col, label_col))
        .offset(first - 1)
        .limit(last - first + 1)
    )


def dense_rank_within_group(group_col: str, measure_col: str) -> Column:
    """Return the dense rank of a measure within its group, in descending order."""
    return dense_rank().over(
        Window.partitionBy(group_col).orderBy(desc_nulls_last(measure_col))
    )


def top_per_group(df: DataFrame, group_col: str, measure_col: str) -> DataFrame:
    """Return the rows with the largest measure in each group, including ties."""
    ranked = df.withColumn("_rank", dense_rank_within_group(group_col, measure_col))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def top_k_labels(df: DataFrame, k: int, measure_col: str, label_col: str) -> DataFrame:
    """Return the top ``k`` labels by measure, broadcast because there are at most ``k`` rows.

    Semi-join to the result to keep rows with a top label. A null label can count towards ``k`` but
    never matches in the join.
    """
    return broadcast(top_k(df, k, measure_col, label_col).select(label_col))


def most_frequent_labels(df: DataFrame, k: int, label_col: str) -> DataFrame:
    """Return the top ``k`` labels by row count. See :func:`top_k_labels`."""
    return top_k_labels(df.groupBy(label_col).count(), k, "count", label_col)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given order without moving all rows to one partition.

    The rows are range-partitioned and sorted, and each partition's row numbers are offset by the
    row counts of the preceding partitions. Only one summary row per partition is collected.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    checkpointed = checkpoint(sorted_df)
    partition_stats = sorted(
        checkpointed.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = col("_id") + get(lit(offsets), col("_part"))
    return checkpointed.withColumn(output_col, row_number.cast("int")).drop(
        "_part", "_id"
    )
