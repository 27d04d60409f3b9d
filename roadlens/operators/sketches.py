"""Frequent-item sketches, computed in a single pass without shuffling the input rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    struct,
)

_MERGE_GROUPS = 512


def estimate_item_counts(df: DataFrame, value: Column, tracked: int) -> DataFrame:
    """Estimate each frequent ``item``'s ``count``; the null item holds the total non-null count.

    The total is exact. Other counts have an error below ``3 / tracked`` of the total, and items
    with a count below twice that bound may be missing. A scan can have a million tasks, too many
    sketches for one task to merge, so they are merged in groups and the group counts are summed.
    """
    sketch = call_function("approx_top_k", col("item"), lit(tracked), lit(tracked))
    null_item = lit(None).cast(df.select(value).schema[0].dataType)
    total_entry = struct(null_item.alias("item"), count("*").alias("count"))
    return (
        df.select(
            value.alias("item"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .dropna()
        .groupBy("group")
        .agg(array_append(sketch, total_entry).alias("counts"))
        .select(inline("counts"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )


def find_frequent_items(
    df: DataFrame, value: Column, share: float, tolerance: float
) -> DataFrame:
    """Return each ``item`` with at least ``share`` of non-null values, and its estimated ``count``.

    No item below ``share - tolerance`` is returned, and count errors are at most ``tolerance`` of
    the total. The sketch is sized for half that error, so a threshold at the midpoint is safe.
    """
    counts = estimate_item_counts(df, value, tracked=math.ceil(12 / tolerance))
    total_count = counts.filter(col("item").isNull()).select("count").scalar()
    return counts.dropna().filter(col("count") >= (share - tolerance / 2) * total_count)
