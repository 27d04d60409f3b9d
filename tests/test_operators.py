"""Tests for DataFrame operators against brute-force results, including skew and edge cases."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from roadlens.operators.components import connected_components
from roadlens.operators.cooccurrence import recurring_pairs
from roadlens.operators.counting import count_matches, product_of_counts
from roadlens.operators.exact_sum import truncated_sum
from roadlens.operators.frames import local_table
from roadlens.operators.itemsets import frequent_itemsets
from roadlens.operators.joins import (
    find_hot_keys,
    join_many_to_many,
    join_on_expressions,
    lookup,
    lookup_with_auto_broadcast,
    generate_unordered_pairs,
)
from roadlens.operators.ranking import (
    most_frequent_labels,
    add_global_row_number,
    rank_slice,
    top_k,
    top_per_group,
)
from roadlens.operators.typos import group_misspellings
from tests.tables import bag


@pytest.fixture
def as_if_large(setting):
    """Disable auto-broadcast and partition coalescing so small tables shuffle like large ones."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 16)


def largest_task_share(df) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def group_by_label(labels) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in labels:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def test_ties_are_broken_by_code_point_with_nulls_last(spark):
    ranking = [
        ("b", 9),
        ("Z", 5),
        ("a", 5),
        ("Ａ", 5),
        ("\U0001f697", 5),
        (None, 5),
        ("A", None),
    ]
    df = local_table(spark, ranking[::-1], "label string, n int").repartition(3)
    assert top_k(df, 9, "n", "label").collect() == ranking
    assert rank_slice(df, 3, 5, "n", "label").collect() == ranking[2:5]
    with pytest.raises(ValueError):
        rank_slice(df, 0, 5, "n", "label")


def test_top_per_group_keeps_ties_and_null_groups(spark):
    expected = [("g", "a", 2), ("g", None, 2), (None, "a", 1)]
    df = local_table(spark, [*expected, ("g", "b", 1)], "g string, label string, n int")
    assert bag(top_per_group(df, "g", "n")) == bag(expected)


def test_null_label_counts_toward_top_k_but_never_joins(spark):
    df = local_table(spark, [(None,)] * 3 + [("a",)] * 2 + [("b",)], "label string")
    matched = df.join(most_frequent_labels(df, 2, "label"), "label", "left_semi")
    assert bag(matched) == {("a",): 2}


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    numbered = add_global_row_number(
        spark.range(1000).repartition(5), [desc("id")], "position"
    )
    assert bag(numbered) == bag((value, 1000 - value) for value in range(1000))
    assert largest_task_share(numbered) < 0.25


_JOIN_SIDE_STRATEGY = st.lists(
    st.tuples(*[st.sampled_from([None, "", "a", "b"])] * 2), max_size=12
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(_JOIN_SIDE_STRATEGY, _JOIN_SIDE_STRATEGY, _JOIN_SIDE_STRATEGY)
def test_count_matches_equals_join_row_counts(spark, first, second, third):
    sides = [first, second, third]
    expected = Counter(
        tuple(label for _, label in rows)
        for rows in itertools.product(*sides)
        if len({key for key, _ in rows}) == 1 and rows[0][0] is not None
    )
    tables = (
        local_table(spark, side, f"k string, l{i} string")
        for i, side in enumerate(sides)
    )
    assert {
        row[:3]: row.matches for row in count_matches("k", *tables).collect()
    } == expected


def test_product_of_counts_is_exact_beyond_64_bits(spark):
    counts = local_table(spark, [(10**12 + 1,) * 3], "a bigint, b bigint, c bigint")
    assert (
        counts.select(product_of_counts("a", "b", "c")).first()[0] == (10**12 + 1) ** 3
    )


def test_truncated_sum_of_numeric_strings_is_exact(spark):
    rng = random.Random(1)
    terms = [
        ("tenths", "0.1", 10),
        ("just short", "0." + "9" * 40, 1),
        *[("carried", "0." + "3" * 40, 2), ("carried", "0." + "3" * 39 + "4", 1)],
        *[("negative", " -2.5", 1), ("negative", "+1.", 1), ("negative", None, 1)],
        ("large", "999999999.5", 2 * 10**9),
        ("no number", None, 3),
    ]
    terms += [
        (
            str(n % 30),
            f"{rng.randint(-9, 9)}.{rng.getrandbits(rng.randint(1, 90))}",
            n % 7 + 1,
        )
        for n in range(300)
    ]
    sums = defaultdict(Fraction)
    for key, number, weight in terms:
        sums[key] += Fraction(number or 0) * weight
    df = local_table(spark, terms, "key string, number string, times bigint")
    result = dict(truncated_sum(df, "key", "number", "times", "sum").collect())
    assert result == {key: int(value) for key, value in sums.items()} | {
        "no number": None
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_salts_hot_keys_and_matches_plain_join(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN id DIV 4 END AS key"
    df = spark.range(4000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    joined = lookup(
        df, lookup_df, ["key"], how, find_hot_keys(df, ["key"], piece_rows=20)
    )
    assert bag(joined) == bag(df.join(lookup_df, "key", how))
    assert largest_task_share(joined) < 0.2


def test_detects_key_that_is_hot_only_at_high_partition_counts(spark, setting):
    setting("spark.sql.shuffle.partitions", 4000)
    df = spark.range(400_000).selectExpr("if(id % 1000 = 0, -1, id) AS key")
    hot_keys = find_hot_keys(df, ["key"], piece_rows=300)
    assert (hot_keys.row_count, list(hot_keys.pieces.values())) == (400_000, [2])


def test_lookup_distributes_duplicate_rows(spark, as_if_large):
    duplicates = spark.range(0, 4000, numPartitions=40).selectExpr("id DIV 4000 AS key")
    hot_keys = find_hot_keys(duplicates, ["key"], piece_rows=20)
    joined = lookup(duplicates, spark.range(3).toDF("key"), ["key"], hot=hot_keys)
    assert joined.count() == 4000
    assert largest_task_share(joined) < 0.25


@pytest.mark.parametrize("join", [lookup, join_many_to_many])
def test_mismatched_join_key_types_are_rejected(spark, join):
    with pytest.raises(TypeError, match="bigint to int"):
        join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(("max_bytes", "fits"), [(10**6, True), (100, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, as_if_large, capsys, max_bytes, fits
):
    joined = lookup_with_auto_broadcast(
        spark.range(90), spark.range(50), ["id"], "inner", max_bytes
    )
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == fits
    assert joined.count() == 50


@pytest.mark.parametrize(("left_rows", "right_rows"), [(300, 240), (600, 9), (9, 600)])
def test_many_to_many_join_salts_hot_keys(spark, as_if_large, left_rows, right_rows):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS key"
    left = spark.range(left_rows).selectExpr(key_expr, "id DIV 6 AS a")
    right = spark.range(right_rows).selectExpr(key_expr, "id AS b")
    joined = join_many_to_many(left, right, ["key"], piece_rows=10)
    assert bag(joined) == bag(left.join(right, "key"))
    assert largest_task_share(joined) < 0.3


def test_many_to_many_join_distributes_duplicates_from_one_partition(
    spark, as_if_large, capsys
):
    duplicates = spark.range(0, 150, numPartitions=1).selectExpr("id DIV 150 AS key")
    joined = join_many_to_many(duplicates, duplicates, ["key"], piece_rows=10)
    assert joined.count() == 150 * 150
    assert largest_task_share(joined) < 0.2
    joined.explain()
    assert "Sort [xxhash64" in capsys.readouterr().out


def test_every_hot_key_is_split_when_there_are_many(spark, setting):
    setting("spark.sql.shuffle.partitions", 4000)
    df = spark.range(1500 * 40).selectExpr("id % 1500 AS key")
    assert list(find_hot_keys(df, ["key"], piece_rows=20).pieces.values()) == [2] * 1500


def test_many_to_many_join_salts_hot_key_with_small_row_share(spark, as_if_large):
    left = spark.range(2_000_000).selectExpr("if(id % 400 = 0, -1, id) AS key")
    joined = join_many_to_many(left, spark.range(-1, 0).toDF("key"), ["key"])
    partition_sizes = joined.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_sizes) >= 3 and sum(size for _, size in partition_sizes) == 5000
    )


def test_join_on_expressions_keeps_both_key_columns(spark, as_if_large):
    texts = [("7",), (" 7",), ("07",)] * 20 + [("8",), ("9",), ("x",), (None,)]
    numbers = [(6,)] * 40 + [(7,), (7,), (0,), (None,)]
    left = local_table(spark, texts, "text string")
    right = local_table(spark, numbers, "n int")
    joined = join_on_expressions(
        left, right, [(col("text").try_cast("int"), col("n") + 1)], piece_rows=8
    )
    assert joined.columns == ["text", "n"]
    assert bag(joined) == {("7", 6): 800, (" 7", 6): 800, ("07", 6): 800, ("8", 7): 2}
    assert largest_task_share(joined) < 0.3
    with pytest.raises(ValueError, match="text"):
        join_on_expressions(left, left, [(col("text"), col("text"))])


def test_unordered_pairs_are_unique_and_distributed(spark, as_if_large):
    baskets = {1: range(90), 2: range(3), 3: range(1)}
    rows = [(key, item) for key, items in baskets.items() for item in items]
    pairs = generate_unordered_pairs(
        local_table(spark, rows, "key int, item int"), "key", "item", 10
    )
    assert bag(pairs) == bag(
        (key, *pair)
        for key, items in baskets.items()
        for pair in itertools.combinations(items, 2)
    )
    assert largest_task_share(pairs) < 0.3


@pytest.mark.parametrize("rays", [9, 50_000])
def test_connected_components_of_chains_stars_and_cycles(spark, rays):
    chain = [(n, n + 1) for n in range(150)]
    star = [(10_000 + n, 1000) for n in range(rays)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    edges = local_table(
        spark, chain + star + cycle + [(3000, 3000), (4000, None)], "a int, b int"
    )
    assert group_by_label(connected_components(edges).collect()) == {
        frozenset(itertools.chain(*subgraph)) for subgraph in (chain, star, cycle)
    }


@pytest.mark.parametrize("small_basket_items", [0, 4, 1000])
def test_recurring_pairs_are_exact_for_any_basket_size_threshold(
    spark, small_basket_items
):
    rng = random.Random(2)
    baskets = [rng.sample(range(60), size) for size in [1, 2, 3, 4] * 40 + [9, 12, 35]]
    counts = Counter(
        p for items in baskets for p in itertools.combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items = local_table(spark, rows, "basket int, item int")
    pairs = recurring_pairs(
        basket_items, basket_items.groupBy("basket").count(), small_basket_items
    )
    assert bag(pairs) == bag(
        (*pair, count) for pair, count in counts.items() if count >= 2
    )


def test_huge_basket_avoids_pair_explosion_when_large_baskets_share_all_its_items(
    spark,
):
    items = spark.range(200_000)
    basket_items = items.selectExpr(
        "explode(array(-1, id DIV 4)) AS basket", "id AS item"
    )
    pairs = recurring_pairs(
        basket_items, basket_items.groupBy("basket").count(), small_basket_items=3
    )
    assert pairs.groupBy("baskets").count().collect() == [(2, 50_000 * 6)]


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.randrange(100),
            rng.choices([*"aaabbcdefg", None], k=2),
            rng.random() < 0.1,
        )
        for _ in range(300)
    ] + [
        (100, [], None),
        (101, [None], True),
        (102, [f"rare {n}" for n in range(500)], False),
    ]
    basket_items = defaultdict(set)
    flagged = {basket for basket, _, flag in rows if flag}
    for basket, items, _ in rows:
        basket_items[basket].update(items)
    expected = {}
    for itemset in (
        s for size in (1, 2, 3) for s in itertools.combinations("abcdefg", size)
    ):
        matching_baskets = {
            basket
            for basket, items in basket_items.items()
            if items.issuperset(itemset)
        }
        if 10 * len(matching_baskets) >= len(basket_items):
            expected[itemset] = (len(matching_baskets), len(matching_baskets & flagged))
    df = local_table(spark, rows, "basket int, items array<string>, flagged boolean")
    result = frequent_itemsets(df, min_share=0.1, max_size=3).collect()
    assert {tuple(row.itemset): row[1:] for row in result} == expected


def test_misspellings_are_grouped_with_highest_weight_neighbour(spark):
    long_text = "".join(random.Random(4).choices("ABCDEFGH", k=20_000))
    # Synthetic misspellings. BATTER is one edit from two common words and must not merge their groups.
    clusters = [
        {"SPEEDING": 90, "SPEDING": 3, "SPEEEDING": 2, "SEPEDING": 2, "SPEEDINK": 1},
        {"BUTTER": 50, "BATTER": 1},
        {"BATTED": 40},
        {"DUI": 9},
        {"DWI": 8},
        {"": 1},
        {long_text: 2, long_text[:-9] + long_text[-8:]: 1},
        {long_text[:-9] + "ANOTHER END": 1},
    ]
    rows = [
        (n, *entry)
        for n, entry in enumerate(e for cluster in clusters for e in cluster.items())
    ]
    grouped = group_misspellings(
        local_table(spark, rows, "id bigint, text string, weight bigint")
    )
    assert group_by_label(grouped.select("text", "group").collect()) == set(
        map(frozenset, clusters)
    )
