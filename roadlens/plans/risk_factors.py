"""Exposure-adjusted risk estimates.

Raw crash counts mostly reflect how common a type of person, vehicle or location is. Each query
here controls for exposure using only the crash records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadlens.functions import conditions as row
from roadlens.functions.aggregates import any_row
from roadlens.functions.numbers import parse_count
from roadlens.functions.text import five_digit_zip
from roadlens.operators.frames import union_by_name
from roadlens.sources.schemas import PERSON_KEY, VEHICLE_KEY
from roadlens.sources.tables import Source, load_table, load_tables

RESTRAINTS = ["BELT", "CHILD SEAT", "HELMET"]


def fault_ratio_by_age(
    spark: SparkSession, source: Source, band_years: int = 10
) -> DataFrame:
    """Compute the ratio of at-fault to not-at-fault drivers per age band.

    Uses quasi-induced exposure on two-vehicle crashes where one vehicle has a contributing factor
    and the other has 'NONE'. Not-at-fault drivers are a proxy for exposure, so a ratio above 1
    means more crashes than the band's share of driving explains. Fault comes from each vehicle's
    latest report, with ties on ``received_ts`` resolved in favour of an at-fault report.
    """
    units, persons = load_tables(spark, source, "unit", "primary_person")
    has_factor = when(
        row.is_known("contrib_factr_id"), col("contrib_factr_id") != "NONE"
    )
    drivers = persons.filter(row.was_driving()).withColumn(
        "age", parse_count("prsn_age")
    )
    report = struct("received_ts", has_factor.alias("at_fault")).alias("report")
    vehicles = (
        union_by_name(
            units.select(*VEHICLE_KEY, report),
            drivers.filter(col("age").between(10, 120)).select(*VEHICLE_KEY, "age"),
        )
        .dropna(subset=VEHICLE_KEY)
        .groupBy(VEHICLE_KEY)
        .agg(*(F.max(column).alias(column) for column in ("report", "age")))
        .filter(col("report").isNotNull())
    )
    at_fault = col("report.at_fault")
    driver_ages = array(
        *(F.max(when(cond, col("age"))) for cond in (at_fault, ~at_fault))
    )
    is_eligible = (
        (count("*") == 2) & (count_if(at_fault) == 1) & (count_if(~at_fault) == 1)
    )
    return (
        vehicles.groupBy("crash_id")
        .agg(when(is_eligible, driver_ages).alias("ages"))
        .select(posexplode("ages").alias("side", "age"))
        .dropna()
        .groupBy((col("age") - col("age") % band_years).alias("age_from"))
        .agg(
            count_if(col("side") == 0).alias("at_fault"),
            count_if(col("side") == 1).alias("not_at_fault"),
        )
        .withColumn("fault_ratio", try_divide("at_fault", "not_at_fault"))
    )


def restraint_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate death risk per restraint, relative to unrestrained occupants of the same vehicle.

    Stratifying by vehicle controls for crash severity. Vehicles with both types of occupant are
    pooled with the Mantel-Haenszel estimator, using per-vehicle counts to avoid a self-join.
    """
    restraint_types = [*RESTRAINTS, "NONE"]
    counts = [
        struct(
            lit(restraint).alias("restraint"),
            count_if(col("prsn_rest_id") == restraint).alias("users"),
            count_if((col("prsn_rest_id") == restraint) & col("killed")).alias(
                "killed"
            ),
        )
        for restraint in restraint_types
    ]
    vehicles = (
        load_table(spark, source, "primary_person")
        .filter(
            col("prsn_rest_id").isin(restraint_types)
            & row.is_known("prsn_injry_sev_id")
        )
        .dropna(subset=PERSON_KEY)
        .groupBy(*PERSON_KEY, "prsn_rest_id")
        .agg(any_row(row.was_killed()).alias("killed"))
        .groupBy(VEHICLE_KEY)
        .agg(array(*counts[:-1]).alias("restrained"), counts[-1].alias("loose"))
        .select("loose", inline("restrained"))
        .filter("users > 0 AND loose.users > 0")
    )
    occupant_count = col("users") + col("loose.users")
    return vehicles.groupBy("restraint").agg(
        count("*").alias("vehicle_count"),
        F.sum("killed").alias("restrained_killed"),
        F.sum("loose.killed").alias("unrestrained_killed"),
        try_divide(
            F.sum(col("killed") / occupant_count * col("loose.users")),
            F.sum(col("loose.killed") / occupant_count * col("users")),
        ).alias("relative_risk"),
    )


def alcohol_zip_hotspots(
    spark: SparkSession, source: Source, min_score: float = 3.0
) -> DataFrame:
    """Find ZIP codes with significantly more alcohol crashes than expected for their crash count.

    ``expected`` is the ZIP's crash count times the overall alcohol share. ``score`` is the excess
    in standard deviations, as a Freeman-Tukey residual so that a single crash in a low-volume ZIP
    is not flagged.
    """
    zip_counts = (
        load_table(spark, source, "primary_person")
        .withColumn("zip5", five_digit_zip("drvr_zip"))
        .dropna(subset=["crash_id", "zip5"])
        .groupBy("zip5", "crash_id")
        .agg(any_row(row.alcohol_positive()).alias("alcohol"))
        .groupBy("zip5")
        .agg(
            count("*").alias("crash_count"),
            count_if("alcohol").alias("alcohol_crashes"),
        )
    )
    overall_share = zip_counts.agg(
        F.sum("alcohol_crashes") / F.sum("crash_count")
    ).scalar()
    observed = col("alcohol_crashes")
    expected = col("expected")
    return (
        zip_counts.withColumn("expected", col("crash_count") * overall_share)
        .withColumn(
            "score", sqrt(observed) + sqrt(observed + 1) - sqrt(4 * expected + 1)
        )
        .filter(col("score") >= min_score)
    )
