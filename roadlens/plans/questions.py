"""Queries that answer the report's ten questions exactly as worded.

While :mod:`roadlens.plans.analyses` counts pairs of rows within a crash, these count crashes or
vehicles, and join each person to their own vehicle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, upper

from roadlens.functions import conditions as row
from roadlens.functions.aggregates import any_row, total
from roadlens.functions.numbers import damage_level, parse_count
from roadlens.operators.counting import (
    count_in_groups_without,
    count_matches,
    keys_where,
)
from roadlens.operators.frames import union_by_name
from roadlens.operators.ranking import (
    most_frequent_labels,
    add_global_row_number,
    rank_order,
    dense_rank_within_group,
    top_k,
    top_k_labels,
)
from roadlens.sources.schemas import PERSON_KEY, VEHICLE_KEY
from roadlens.sources.tables import Source, load_table, load_tables


def multi_male_fatality_crashes(
    spark: SparkSession, source: Source, more_than: int = 2
) -> DataFrame:
    """Question 1: return crashes whose death count summed over male rows exceeds ``more_than``.

    Some agencies repeat the crash's total death count on every victim's row, so ``males_killed``
    gives the number of distinct males labelled as killed for comparison.
    """
    return (
        load_table(spark, source, "primary_person")
        .filter(row.is_male() & col("crash_id").isNotNull())
        .withColumn("deaths", parse_count("death_cnt"))
        .filter((col("deaths") != 0) | row.was_killed())
        .groupBy(PERSON_KEY)
        .agg(F.sum("deaths").alias("deaths"), any_row(row.was_killed()).alias("killed"))
        .groupBy("crash_id")
        .agg(
            F.sum("deaths").alias("male_deaths"),
            count_if("killed").alias("males_killed"),
        )
        .filter(col("male_deaths") > more_than)
    )


def charged_two_wheelers(spark: SparkSession, source: Source) -> DataFrame:
    """Question 2: count all two-wheelers, those charged, and those with a speed-related charge."""
    units, charges = load_tables(spark, source, "unit", "charges")
    charged_vehicles = (
        charges.dropna(subset="charge")
        .groupBy(VEHICLE_KEY)
        .agg(any_row(upper("charge").contains("SPEED")).alias("for_speed"))
    )
    return (
        keys_where(units, row.is_two_wheeler(), *VEHICLE_KEY)
        .join(charged_vehicles, VEHICLE_KEY, "left")
        .agg(
            count("*").alias("two_wheelers"),
            count("for_speed").alias("booked"),
            count_if("for_speed").alias("booked_for_speed"),
        )
    )


def driver_death_no_airbag_car_makes(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Question 3: return the top k makes by cars whose driver died with the airbag not deployed."""
    units, persons = load_tables(spark, source, "unit", "primary_person")
    cars = keys_where(units, row.is_car() & row.has_make(), *VEHICLE_KEY, "veh_make_id")
    driver_died_no_airbag = (
        row.was_driving() & row.was_killed() & row.airbag_not_deployed()
    )
    makes = (
        cars.join(
            keys_where(persons, driver_died_no_airbag, *VEHICLE_KEY),
            VEHICLE_KEY,
            "left_semi",
        )
        .groupBy("veh_make_id")
        .agg(count("*").alias("car_count"))
    )
    return top_k(makes, k, "car_count", "veh_make_id")


def hit_and_run_vehicle_count(spark: SparkSession, source: Source) -> DataFrame:
    """Question 4: count hit-and-run vehicles with a licensed person, at crash and vehicle level.

    ``unit_rows`` counts vehicle rows with a licensed person anywhere in the crash.
    ``own_driver_vehicles`` counts distinct vehicles whose own driver was licensed.
    """
    units, persons = load_tables(spark, source, "unit", "primary_person")
    hit_and_runs = units.filter(row.hit_and_run()).select(
        *VEHICLE_KEY, lit(True).alias("fled")
    )
    licensed = persons.filter(row.has_valid_licence())
    vehicles = (
        union_by_name(
            hit_and_runs,
            licensed.select(*VEHICLE_KEY, "prsn_type_id", lit(True).alias("licensed")),
        )
        .dropna(subset="crash_id")
        .groupBy(VEHICLE_KEY)
        .agg(
            count("fled").alias("unit_rows"),
            any_row("licensed").alias("licensed"),
            any_row(row.was_driving() & col("unit_nbr").isNotNull()).alias(
                "own_driver"
            ),
        )
    )
    crashes = vehicles.groupBy("crash_id").agg(
        F.sum("unit_rows").alias("unit_rows"),
        any_row("licensed").alias("licensed"),
        count_if(col("own_driver") & (col("unit_rows") > 0)).alias("vehicles"),
    )
    return crashes.filter("licensed").agg(
        total("unit_rows").alias("unit_rows"),
        total("vehicles").alias("own_driver_vehicles"),
    )


def states_by_crashes_without_females(spark: SparkSession, source: Source) -> DataFrame:
    """Question 5: rank all licence states by distinct crashes involving no females."""
    persons = load_table(spark, source, "primary_person")
    states = (
        count_in_groups_without(
            persons, "crash_id", row.is_female(), "drvr_lic_state_id"
        )
        .groupBy("drvr_lic_state_id")
        .agg(count("*").alias("crash_count"))
    )
    return add_global_row_number(
        states, rank_order("crash_count", "drvr_lic_state_id"), "position"
    )


def make_casualty_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Question 6: rank all makes by injuries plus deaths, using every parseable count."""
    makes = (
        load_table(spark, source, "unit")
        .filter(row.has_make())
        .groupBy("veh_make_id")
        .agg(
            count("*").alias("unit_count"),
            total(parse_count("tot_injry_cnt")).alias("injuries"),
            total(parse_count("death_cnt")).alias("deaths"),
        )
        .withColumn("casualties", col("injuries") + col("deaths"))
    )
    return add_global_row_number(
        makes, rank_order("casualties", "veh_make_id"), "position"
    )


def occupant_ethnicity_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Question 7: rank ethnic groups by occupant count within each body style.

    If a vehicle is reported with multiple styles, its occupants count towards each of them.
    """
    units, persons = load_tables(spark, source, "unit", "primary_person")
    styles = units.select(*VEHICLE_KEY, "veh_body_styl_id").distinct()
    occupant_counts = persons.groupBy(*VEHICLE_KEY, "prsn_ethnicity_id").count()
    return (
        styles.join(occupant_counts, VEHICLE_KEY)
        .groupBy("veh_body_styl_id", "prsn_ethnicity_id")
        .agg(F.sum("count").alias("person_count"))
        .withColumn(
            "style_rank", dense_rank_within_group("veh_body_styl_id", "person_count")
        )
    )


def alcohol_zips_by_crashes(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Question 8: return the top k ZIP codes by distinct car crashes involving alcohol."""
    units, persons = load_tables(spark, source, "unit", "primary_person")
    zip_counts = (
        keys_where(persons, row.alcohol_positive(), "crash_id", "drvr_zip")
        .join(keys_where(units, row.is_car(), "crash_id"), "crash_id")
        .groupBy("drvr_zip")
        .agg(count("*").alias("crash_count"))
    )
    return top_k(zip_counts, k, "crash_count", "drvr_zip")


def severe_crashes_without_property_damage(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Question 9: return crashes with a severely damaged insured vehicle and no property damage.

    Crashes with no damages rows are included; those with both 'NONE' and another value are not.
    """
    units, damages = load_tables(spark, source, "unit", "damages")
    return (
        units.filter(
            col("crash_id").isNotNull() & row.is_insured() & row.severely_damaged()
        )
        .groupBy("crash_id")
        .agg(F.max(damage_level()).alias("max_level"))
        .join(
            keys_where(damages, ~row.nothing_damaged(), "crash_id"),
            "crash_id",
            "left_anti",
        )
    )


def speeding_makes_by_vehicle(
    spark: SparkSession, source: Source, k: int = 5, colors: int = 10, states: int = 25
) -> DataFrame:
    """Question 10: return the top k makes by vehicle rows in speeding crashes.

    The vehicle must have one of the most frequent colours, and its crash must involve a licensed
    person from one of the states with the most offences, counted as (person, charge) pairs.
    """
    charges, persons, units = load_tables(
        spark, source, "charges", "primary_person", "unit"
    )
    state, color = "drvr_lic_state_id", "veh_color_id"
    offence_counts = count_matches(
        "crash_id",
        persons.select("crash_id", state).dropna(),
        charges.select("crash_id"),
    )
    top_states = top_k_labels(offence_counts, states, "matches", state)
    top_state_persons = persons.join(top_states, state, "left_semi")
    crashes = keys_where(top_state_persons, row.has_valid_licence(), "crash_id").join(
        keys_where(charges, row.mentions_speed(), "crash_id"), "crash_id"
    )
    makes = (
        units.join(
            most_frequent_labels(units.dropna(subset=color), colors, color),
            color,
            "left_semi",
        )
        .groupBy("crash_id", "veh_make_id")
        .count()
        .join(crashes, "crash_id")
        .groupBy("veh_make_id")
        .agg(F.sum("count").alias("unit_count"))
    )
    return top_k(makes, k, "unit_count", "veh_make_id")
