"""Exact co-occurrence counts for item pairs that appear in at least two baskets.

Pair generation is quadratic in basket size, so the strategy depends on size. Small baskets are
fully expanded. Large baskets generate pairs only from items shared with another large basket. The
largest basket is never expanded: any recurring pair also appears in another basket, so it is only
checked against the pairs generated from the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import (
    lookup,
    lookup_with_auto_broadcast,
    generate_unordered_pairs,
)
from roadlens.operators.ranking import top_k_labels
from roadlens.sources.scratch import materialize

SMALL_BASKET_ITEMS = 64
_PAIR = ["item_a", "item_b"]


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    """Sum the basket counts per pair, treating a missing ``baskets`` value as 1."""
    return (
        union_by_name(*counts)
        .fillna(1, "baskets")
        .groupBy(_PAIR)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _explode_by_item(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, one per ``item``."""
    return pairs.select(*_PAIR, explode(array(*_PAIR)).alias("item"))


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count pairs in baskets of bounded size. Identical baskets are expanded only once."""
    distinct_baskets = (
        basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    exploded = distinct_baskets.select(
        "*", posexplode("items").alias("index", "item_a")
    )
    return _sum_pair_counts(exploded.withColumn("item_b", explode(remaining_items)))


def _large_basket_pairs(
    basket_items: DataFrame, item_stats: DataFrame, small_pairs: DataFrame
) -> DataFrame:
    """Return one row per large basket and pair in it that may also occur in another basket.

    ``item_stats`` has each item's large-basket count and one such basket id. Pairs with an item in
    only one large basket can recur only in a small basket, so they are taken from ``small_pairs``.
    """
    shared_items = materialize(
        lookup(basket_items, item_stats.filter("holders > 1"), ["item"], "left_semi")
    )
    shared_pairs = generate_unordered_pairs(shared_items, "basket", "item")

    other_item = when(col("item") == col("item_a"), col("item_b")).otherwise(
        col("item_a")
    )
    candidates = lookup(
        _explode_by_item(small_pairs),
        item_stats.filter("holders = 1"),
        ["item"],
        "inner",
    )
    candidates = materialize(candidates.withColumn("item", other_item))
    matched_pairs = lookup(candidates, basket_items, ["basket", "item"], "left_semi")
    return union_by_name(
        shared_pairs.select(_PAIR), matched_pairs.select(_PAIR).distinct()
    )


def _pairs_within(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``pairs``, which must be distinct, to those with both items in ``items``."""
    match_counts = (
        lookup(_explode_by_item(pairs), items, ["item"], "left_semi")
        .groupBy(_PAIR)
        .count()
    )
    return match_counts.filter(col("count") == 2).drop("count")


def recurring_pairs(
    basket_items: DataFrame,
    basket_sizes: DataFrame,
    small_basket_items: int = SMALL_BASKET_ITEMS,
) -> DataFrame:
    """Count the baskets containing each item pair, keeping pairs that occur in at least two.

    ``basket_items`` is a materialized table of distinct ``basket`` and ``item`` rows, and
    ``basket_sizes`` has the item ``count`` per ``basket``. Returns ``item_a``, ``item_b`` and
    ``baskets``, with ``item_a < item_b``. The ``small_basket_items`` threshold only selects the
    strategy and does not affect the result.
    """
    is_recurring = col("baskets") >= 2
    large_baskets = basket_sizes.filter(col("count") > small_basket_items)
    if large_baskets.isEmpty():
        return _count_small_basket_pairs(basket_items).filter(is_recurring)

    small_pairs = materialize(
        _count_small_basket_pairs(
            lookup_with_auto_broadcast(
                basket_items, large_baskets, ["basket"], "left_anti"
            )
        )
    )
    basket_items = materialize(
        lookup_with_auto_broadcast(basket_items, large_baskets, ["basket"], "left_semi")
    )
    item_stats = materialize(
        basket_items.groupBy("item").agg(
            count("*").alias("holders"), F.min("basket").alias("basket")
        )
    )
    largest_basket = top_k_labels(large_baskets, 1, "count", "basket")
    large_pairs = _large_basket_pairs(
        basket_items.join(largest_basket, "basket", "left_anti"),
        item_stats,
        small_pairs,
    )
    partial_counts = materialize(_sum_pair_counts(small_pairs, large_pairs))
    pairs_in_largest = _pairs_within(
        basket_items.join(largest_basket, "basket", "left_semi"), partial_counts
    )
    return _sum_pair_counts(partial_counts, pairs_in_largest).filter(is_recurring)
