"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth cannot limit itemset size, so one frequent long basket makes its output
exponential. It also cannot count a second measure. This module uses a level-wise search instead.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
)

from roadlens.functions.aggregates import any_row
from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.sources.scratch import checkpoint, materialize


def _weighted_baskets(df: DataFrame, min_share: float) -> tuple[DataFrame, int]:
    """Return the distinct baskets, pruned to frequent items, and the minimum support count."""
    # Add a null sentinel item to every basket, so its count is the total number of baskets. Items
    # are wrapped in single-element arrays to make the join null-safe.
    basket_items = materialize(
        df.withColumn("item", explode(array_append("items", lit(None).cast("string"))))
        .groupBy("basket", "item")
        .agg(any_row("flagged").alias("flagged"))
    )
    item_counts = checkpoint(basket_items.groupBy("item").count())
    basket_count = item_counts.agg(F.max("count")).first()[0] or 0
    min_count = math.ceil(Fraction(str(min_share)) * basket_count)
    singleton = array("item").alias("itemset")
    frequent_items = item_counts.filter(col("count") >= min_count).select(singleton)
    baskets = (
        lookup_with_auto_broadcast(
            basket_items.select("*", singleton),
            frequent_items,
            ["itemset"],
            "left_semi",
        )
        .groupBy("basket")
        .agg(
            sort_array(collect_list("item")).alias("rest"),
            F.max("flagged").alias("flagged"),
        )
        .groupBy("rest")
        .agg(count("*").alias("baskets"), count_if("flagged").alias("flagged_baskets"))
    )
    return materialize(baskets), min_count


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Generate the next candidates by extending each itemset with each remaining basket item."""
    return candidates.select("*", posexplode("rest").alias("index", "item")).select(
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        "baskets",
        "flagged_baskets",
    )


def frequent_itemsets(df: DataFrame, min_share: float, max_size: int) -> DataFrame:
    """Find itemsets of up to ``max_size`` items with support of at least ``min_share``.

    ``df`` has ``basket``, ``items`` (a string array; nulls are ignored) and ``flagged``, with
    any number of rows per basket. The result has the sorted ``itemset``, the number of ``baskets``
    containing it, and how many of those have a flagged row (``flagged_baskets``).

    Infrequent items are pruned before baskets are aggregated into arrays, identical baskets are
    processed once, and only frequent itemsets are extended.
    """
    baskets, min_count = _weighted_baskets(df, min_share)
    candidates = baskets.withColumn("itemset", array().cast("array<string>"))
    levels = []
    for size in range(1, max_size + 1):
        candidates = _extend_itemsets(candidates)
        frequent = (
            candidates.groupBy("itemset")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("baskets", "flagged_baskets")
                )
            )
            .filter(col("baskets") >= min_count)
        )
        if size < max_size:
            frequent = checkpoint(frequent)
            candidates = lookup_with_auto_broadcast(
                candidates, frequent, ["itemset"], "left_semi"
            )
        levels.append(frequent)
    return union_by_name(*levels)
