"""Patterns across crashes: recurring vehicles, linked crash groups and co-occurrence."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_if,
    datediff,
    lag,
    lit,
    size,
    struct,
    when,
)

from roadlens.functions import conditions as row
from roadlens.functions.aggregates import any_row, total
from roadlens.functions.text import wording
from roadlens.operators.components import connected_components
from roadlens.operators.cooccurrence import recurring_pairs
from roadlens.operators.frames import union_by_name
from roadlens.operators.itemsets import frequent_itemsets
from roadlens.operators.joins import lookup, lookup_with_auto_broadcast
from roadlens.sources.schemas import VEHICLE_KEY
from roadlens.sources.scratch import materialize
from roadlens.sources.tables import Source, load_table, load_tables


def _load_vehicle_crash_links(spark: SparkSession, source: Source) -> DataFrame:
    """Load the vehicle rows with a full VIN and a non-null crash id."""
    return (
        load_table(spark, source, "unit")
        .filter(row.has_full_vin())
        .dropna(subset="crash_id")
    )


def repeat_crash_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles in multiple crashes, with hit-and-run counts and the minimum gap in days.

    Crashes are pre-aggregated by day, so each VIN's window partition has at most one row per date.
    """
    daily_counts = (
        _load_vehicle_crash_links(spark, source)
        .groupBy("vin", "crash_id")
        .agg(
            F.min("crash_ts").cast("date").alias("day"),
            any_row(row.hit_and_run()).alias("fled"),
        )
        .groupBy("vin", "day")
        .agg(count("*").alias("crashes"), count_if("fled").alias("fled"))
    )
    previous_day = lag("day").over(Window.partitionBy("vin").orderBy("day"))
    has_same_day_crashes = col("day").isNotNull() & (col("crashes") > 1)
    gap_days = when(has_same_day_crashes, 0).otherwise(datediff("day", previous_day))
    return (
        daily_counts.withColumn("gap", gap_days)
        .groupBy("vin")
        .agg(
            F.sum("crashes").alias("crash_count"),
            F.sum("fled").alias("hit_and_run_crashes"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.min("gap").alias("min_gap_days"),
        )
        .filter(col("crash_count") >= 2)
    )


def linked_crash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of crashes that share vehicles (possible staged-crash rings).

    Each linked crash gets its component's minimum crash id, crash count and vehicle count.
    A vehicle's crashes are linked only to its minimum crash id, which avoids pairwise edges.
    The vehicle is also counted at that crash, so it counts once per component.
    """
    vehicle_crashes = _load_vehicle_crash_links(spark, source).select("vin", "crash_id")
    vehicles = materialize(
        vehicle_crashes.groupBy("vin").agg(
            F.min("crash_id").alias("first_crash"),
            (F.min("crash_id") != F.max("crash_id")).alias("recurs"),
        )
    )
    edges = lookup(vehicle_crashes, vehicles.filter("recurs"), ["vin"], "inner")
    components = connected_components(edges.select("crash_id", "first_crash"))
    vehicle_counts = vehicles.groupBy(col("first_crash").alias("node")).count()
    members = materialize(components.join(vehicle_counts, "node", "left"))
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_crashes"),
        total("count").alias("group_vehicles"),
    )
    crashes = members.select("component", col("node").alias("crash_id"))
    return lookup(crashes, component_stats, ["component"], "inner").drop("component")


def charge_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of normalized charge descriptions that co-occur on at least two vehicles.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    basket_items = materialize(
        load_table(spark, source, "charges")
        .select(*VEHICLE_KEY, wording("charge").alias("item"))
        .dropna()
        .distinct()
        .select(struct(*VEHICLE_KEY).alias("basket"), "item")
    )
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    item_counts = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= 2)
    )
    pairs = materialize(recurring_pairs(basket_items, basket_sizes))
    pairs = pairs.toDF("wording_a", "wording_b", "vehicles_both")
    for side in "ab":
        counts = item_counts.toDF(f"wording_{side}", f"vehicles_{side}")
        pairs = lookup_with_auto_broadcast(pairs, counts, [f"wording_{side}"])
    numerator = col("vehicles_both").cast("double") * basket_sizes.count()
    lift = numerator / (col("vehicles_a").cast("double") * col("vehicles_b"))
    return pairs.select(
        "wording_a",
        "wording_b",
        "vehicles_both",
        "vehicles_a",
        "vehicles_b",
        lift.alias("lift"),
    )


def _format_circumstance(kind: str, column: str) -> Column:
    """Format a label as 'kind=label', or return null if it is unknown or 'NONE'."""
    is_informative = row.is_known(column) & (col(column) != "NONE")
    return when(is_informative, concat(lit(f"{kind}="), column))


def frequent_crash_circumstances(
    spark: SparkSession, source: Source, min_share: float = 0.01, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of contributing factors, body styles and licence types.

    ``min_share`` is the minimum support (1% of crashes by default). Each itemset is returned with
    its total and fatal crash counts.
    """
    units, persons = load_tables(spark, source, "unit", "primary_person")
    vehicle_items = array(
        _format_circumstance("factor", "contrib_factr_id"),
        _format_circumstance("style", "veh_body_styl_id"),
    )
    person_items = array(_format_circumstance("licence", "drvr_lic_type_id"))
    basket = col("crash_id").alias("basket")
    circumstances = union_by_name(
        units.select(basket, vehicle_items.alias("items")),
        persons.select(
            basket, person_items.alias("items"), row.was_killed().alias("flagged")
        ),
    )
    return frequent_itemsets(
        circumstances.dropna(subset="basket"), min_share, max_size
    ).select(
        array_join("itemset", "|").alias("items"),
        size("itemset").alias("item_count"),
        col("baskets").alias("crash_count"),
        col("flagged_baskets").alias("fatal_crashes"),
    )
