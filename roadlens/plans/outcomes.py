"""Road-safety breakdowns: casualties and death rates by vehicle, equipment, location and month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping_id,
    hour,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from roadlens.functions import conditions as row
from roadlens.functions.aggregates import any_row, total
from roadlens.functions.numbers import damage_level, parse_count
from roadlens.functions.text import five_digit_zip
from roadlens.functions.times import month_of
from roadlens.operators.counting import keys_where
from roadlens.operators.frames import union_by_name
from roadlens.operators.ranking import rank_order
from roadlens.sources.schemas import VEHICLE_KEY
from roadlens.sources.tables import Source, load_table, load_tables


def casualty_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate vehicles, crashes, injuries and deaths over a cube of make and body style.

    ``grain`` identifies the grouping set, distinguishing subtotals from groups with a null label.
    """
    grains = lit(["make_style", "make", "style", "all"])
    return (
        load_table(spark, source, "unit")
        .withColumns(
            {
                "injuries": parse_count("tot_injry_cnt"),
                "deaths": parse_count("death_cnt"),
            }
        )
        .cube("veh_make_id", "veh_body_styl_id")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            count("*").alias("unit_count"),
            count_distinct("crash_id").alias("crash_count"),
            total("injuries").alias("injuries"),
            total("deaths").alias("deaths"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def _count_crashes_by_period(
    spark: SparkSession, source: Source, *periods: Column
) -> DataFrame:
    """Count total, fatal, alcohol and speeding crashes per period of ``crash_ts``.

    Each crash uses the earliest timestamp in its person rows. Crashes without one are excluded.
    """
    persons, charges = load_tables(spark, source, "primary_person", "charges")
    flags = ["fatal", "alcohol", "speeding"]
    reports = union_by_name(
        persons.select(
            "crash_id",
            "crash_ts",
            row.was_killed().alias("fatal"),
            row.alcohol_positive().alias("alcohol"),
        ),
        charges.filter(row.mentions_speed()).select(
            "crash_id", lit(True).alias("speeding")
        ),
    )
    return (
        reports.dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(
            F.min("crash_ts").alias("crash_ts"),
            *(any_row(flag).alias(flag) for flag in flags),
        )
        .dropna(subset="crash_ts")
        .groupBy(*periods)
        .agg(
            count("*").alias("crash_count"),
            *(count_if(flag).alias(f"{flag}_crashes") for flag in flags),
        )
    )


def crashes_by_hour_of_week(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, fatal, alcohol and speeding crashes by weekday (Monday is 1) and hour."""
    weekday = F.weekday(col("crash_ts").cast("date")) + 1
    return _count_crashes_by_period(
        spark, source, weekday.alias("weekday"), hour("crash_ts").alias("hour")
    )


def monthly_crash_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly total, fatal, alcohol and speeding crashes, with the month-over-month ratio."""
    months = _count_crashes_by_period(
        spark, source, month_of("crash_ts").alias("month")
    )
    # Explode each row into its own month and the next, so the ratio is null after a missing month.
    is_current = col("month") == col("crash_month")
    return (
        months.withColumn(
            "crash_month", explode(array("month", add_months("month", 1)))
        )
        .groupBy("crash_month")
        .agg(
            *(
                F.max(when(is_current, col(name))).alias(name)
                for name in months.columns[1:]
            ),
            F.max(when(~is_current, col("crash_count"))).alias("previous"),
        )
        .dropna(subset="crash_count")
        .withColumn("ratio_to_previous", col("crash_count") / col("previous"))
        .drop("previous")
    )


def airbag_restraint_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute death rates by airbag status, restraint use and whether vehicle damage was severe."""
    persons, units = load_tables(spark, source, "primary_person", "unit")
    equipment_cols = ["prsn_airbag_id", "prsn_rest_id"]
    severe_damage_keys = keys_where(units, row.severely_damaged(), *VEHICLE_KEY)
    return (
        persons.groupBy(*VEHICLE_KEY, *equipment_cols)
        .agg(count("*").alias("people"), count_if(row.was_killed()).alias("killed"))
        .join(severe_damage_keys.withColumn("wreck", lit(True)), VEHICLE_KEY, "left")
        .groupBy(*equipment_cols, col("wreck").isNotNull().alias("severe_damage"))
        .agg(
            F.sum("people").alias("person_count"), F.sum("killed").alias("killed_count")
        )
        .withColumn("death_rate", col("killed_count") / col("person_count"))
    )


def insurance_by_state_and_damage(spark: SparkSession, source: Source) -> DataFrame:
    """Count insured vehicles and uninsured hit-and-run vehicles by plate state and damage level."""
    is_insured = row.is_insured().eqNullSafe(True)
    return (
        load_table(spark, source, "unit")
        .groupBy("veh_lic_state_id", damage_level().alias("damage_level"))
        .agg(
            count("*").alias("unit_count"),
            count_if(is_insured).alias("insured_count"),
            count_if(~is_insured & row.hit_and_run()).alias("uninsured_hit_and_run"),
        )
        .withColumn("insured_share", col("insured_count") / col("unit_count"))
    )


def top_alcohol_zips_per_state(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return each licence state's top k five-digit ZIPs by alcohol crashes, with alcohol share."""
    location_cols = ["drvr_lic_state_id", "zip5"]
    # Five-digit ZIP codes limit each state's window partition to 100,000 rows.
    window = Window.partitionBy("drvr_lic_state_id").orderBy(
        rank_order("alcohol_crashes", "zip5")
    )
    return (
        load_table(spark, source, "primary_person")
        .withColumn("zip5", five_digit_zip("drvr_zip"))
        .dropna(subset=["crash_id", *location_cols])
        .groupBy(*location_cols, "crash_id")
        .agg(any_row(row.alcohol_positive()).alias("alcohol"))
        .groupBy(location_cols)
        .agg(
            count("*").alias("crash_count"),
            count_if("alcohol").alias("alcohol_crashes"),
        )
        .filter(col("alcohol_crashes") > 0)
        .select(
            *location_cols,
            row_number().over(window).alias("position"),
            "crash_count",
            "alcohol_crashes",
            (col("alcohol_crashes") / col("crash_count")).alias("alcohol_share"),
        )
        .filter(col("position") <= k)
    )


def licence_condition_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, charged and driver-fatality vehicles per licence endorsement or restriction."""
    endorsements, restrictions, charges, persons = load_tables(
        spark, source, "endorsements", "restrictions", "charges", "primary_person"
    )
    licence_conditions = (
        table.select(*VEHICLE_KEY, lit(kind).alias("kind"), col(column).alias("label"))
        for kind, table, column in (
            ("endorsement", endorsements, "drvr_lic_endors_id"),
            ("restriction", restrictions, "drvr_lic_restric_id"),
        )
    )
    killed_drivers = persons.filter(row.was_driving() & row.was_killed())
    outcomes = (
        union_by_name(
            charges.dropna(subset="charge").select(
                *VEHICLE_KEY, lit(True).alias("charged")
            ),
            killed_drivers.select(*VEHICLE_KEY, lit(True).alias("killed")),
        )
        .groupBy(VEHICLE_KEY)
        .agg(any_row("charged").alias("charged"), any_row("killed").alias("killed"))
    )
    return (
        union_by_name(*licence_conditions)
        .dropna()
        .distinct()
        .join(outcomes, VEHICLE_KEY, "left")
        .groupBy("kind", "label")
        .agg(
            count("*").alias("vehicle_count"),
            count_if("charged").alias("charged_count"),
            count_if("killed").alias("driver_killed_count"),
        )
    )


def _get_latest_body_styles(units: DataFrame) -> DataFrame:
    """Return each vehicle's latest body style, breaking ties by style ascending, nulls last."""
    received_ts = col("received_ts")
    style = col("veh_body_styl_id")
    sort_key = struct(
        received_ts.isNull(),
        lit("1970-01-01").cast("timestamp_ntz") - received_ts,
        style.isNull(),
        style.alias("style"),
    )
    vehicles = units.dropna(subset=VEHICLE_KEY).groupBy(VEHICLE_KEY)
    return vehicles.agg(F.min(sort_key)["style"].alias("style"))


def collision_style_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute fatality rates by own and opposing body style in two-vehicle crashes.

    Selecting the two vehicles with min and max avoids a self-join or collecting a crash's
    vehicles into a list, regardless of how many it has.
    """
    units, persons = load_tables(spark, source, "unit", "primary_person")
    deaths = keys_where(persons, row.was_killed(), *VEHICLE_KEY).withColumn(
        "fatal", lit(True)
    )
    vehicle = struct("style", "fatal")
    collisions = (
        _get_latest_body_styles(units)
        .join(deaths, VEHICLE_KEY, "left")
        .groupBy("crash_id")
        .agg(
            count("*").alias("vehicles"),
            F.min(vehicle).alias("a"),
            F.max(vehicle).alias("b"),
        )
        .filter(col("vehicles") == 2)
    )
    ordered_pairs = (
        struct(col(own).alias("own"), col(other).alias("other"))
        for own, other in (("a", "b"), ("b", "a"))
    )
    return (
        collisions.select(inline(array(*ordered_pairs)))
        .groupBy(
            col("own.style").alias("own_style"), col("other.style").alias("other_style")
        )
        .agg(
            count("*").alias("vehicle_count"),
            count_if("own.fatal").alias("fatal_count"),
        )
        .withColumn("fatal_rate", col("fatal_count") / col("vehicle_count"))
    )
