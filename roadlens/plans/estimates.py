"""Approximate aggregates that scan a table once and shuffle only fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from roadlens.functions import conditions as row
from roadlens.functions.text import wording
from roadlens.functions.times import month_of, report_delay
from roadlens.operators.sketches import find_frequent_items
from roadlens.sources.tables import Source, load_table

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed so empty strings are not skipped."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def approx_crashes_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count people and estimate distinct crashes and ZIP codes (within 5%) per licence state."""
    return (
        load_table(spark, source, "primary_person")
        .groupBy("drvr_lic_state_id")
        .agg(
            count("*").alias("person_count"),
            hll_sketch_estimate(_distinct_sketch("crash_id")).alias("crash_estimate"),
            hll_sketch_estimate(_distinct_sketch("drvr_zip")).alias("zip_estimate"),
        )
    )


def approx_vehicles_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly and cumulative distinct crashed vehicles per make, to within 5%.

    The cumulative estimate merges the monthly sketches, so a recurring vehicle is counted once.
    """
    cumulative_sketch = hll_union_agg("vins").over(
        Window.partitionBy("veh_make_id").orderBy("crash_month")
    )
    return (
        load_table(spark, source, "unit")
        .filter(row.has_full_vin() & col("crash_ts").isNotNull())
        .groupBy("veh_make_id", month_of("crash_ts").alias("crash_month"))
        .agg(count("*").alias("unit_count"), _distinct_sketch("vin").alias("vins"))
        .withColumn("month_estimate", hll_sketch_estimate("vins"))
        .withColumn("to_date_estimate", hll_sketch_estimate(cumulative_sketch))
        .drop("vins")
    )


def approx_frequent_charges(
    spark: SparkSession, source: Source, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the descriptions used on at least ``share`` of all charges, with estimated counts.

    No description with a share below ``share - tolerance`` is returned, and each estimate is
    accurate to within ``tolerance`` times the total charge count.
    """
    charges = load_table(spark, source, "charges")
    frequent_charges = find_frequent_items(charges, wording("charge"), share, tolerance)
    return frequent_charges.toDF("wording", "row_estimate")


def approx_report_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of vehicle report delay per crash month.

    The 99th percentile indicates how long to wait before treating a month's data as complete.
    """
    percentiles = [50, 90, 99]
    quantiles = percentile_approx(
        report_delay().cast("bigint"),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        load_table(spark, source, "unit")
        .dropna(subset=["crash_ts", "received_ts"])
        .groupBy(month_of("crash_ts").alias("crash_month"))
        .agg(count("*").alias("report_count"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_seconds": col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )
