"""Count over many-to-many relationships without materializing the joined rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if


def product_of_counts(*count_cols: str) -> Column:
    """Multiply row counts as decimals, since a hot key in two tables can overflow 64 bits."""
    first, *others = map(col, count_cols)
    return reduce(operator.mul, others, first.cast("decimal(20,0)"))


def count_matches(join_key: str, *dfs: DataFrame) -> DataFrame:
    """Count the rows that an inner join on ``join_key`` would produce, grouped by the other columns.

    Returns the non-key columns and the decimal column ``matches``. Each input is pre-aggregated
    and the counts are multiplied, so a key contributes one row per group regardless of how many
    input rows it has.
    """
    count_cols = [f"_rows_{index}" for index in range(len(dfs))]
    count_dfs = [
        df.dropna(subset=join_key).groupBy(df.columns).agg(count("*").alias(count_col))
        for df, count_col in zip(dfs, count_cols)
    ]
    joined = reduce(lambda left, right: left.join(right, join_key), count_dfs)
    group_cols = [column for df in dfs for column in df.columns if column != join_key]
    return joined.groupBy(group_cols).agg(
        F.sum(product_of_counts(*count_cols)).alias("matches")
    )


def keys_where(df: DataFrame, condition: Column, *key_cols: str) -> DataFrame:
    """Return the distinct keys of rows matching ``condition``, dropping keys that contain a null."""
    return df.filter(condition).select(*key_cols).dropna().distinct()


def count_in_groups_without(
    df: DataFrame, key_col: str, condition: Column, label_col: str
) -> DataFrame:
    """Count rows per key and label, for non-null keys with no row matching ``condition``.

    Returns ``key_col``, ``label_col`` and ``row_count``. Rows are pre-aggregated, so each window
    partition contains only one row per label.
    """
    counts = (
        df.dropna(subset=key_col)
        .groupBy(key_col, label_col)
        .agg(count("*").alias("row_count"), count_if(condition).alias("_members"))
    )
    return (
        counts.withColumn(
            "_members", F.max("_members").over(Window.partitionBy(key_col))
        )
        .filter(col("_members") == 0)
        .drop("_members")
    )
