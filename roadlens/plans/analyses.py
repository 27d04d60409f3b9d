"""The ten numbered analyses of the crash report.

Tables are joined on crash id only, so several metrics count (vehicle, person) pairs rather than
crashes or vehicles, and rows are not deduplicated. This preserves the report's established
definitions, along with its column names; :mod:`roadlens.plans.questions` answers the same
questions literally. :mod:`roadlens.jobs.report` publishes these results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode_outer, lit, when

from roadlens.functions import conditions as row
from roadlens.functions.numbers import is_number, parse_count
from roadlens.operators.counting import (
    count_in_groups_without,
    count_matches,
    keys_where,
    product_of_counts,
)
from roadlens.operators.exact_sum import truncated_sum
from roadlens.operators.frames import union_by_name
from roadlens.operators.ranking import (
    most_frequent_labels,
    rank_slice,
    top_k,
    top_per_group,
    top_k_labels,
)
from roadlens.sources.scratch import checkpoint
from roadlens.sources.tables import Source, load_table, load_tables

# Number of top colours and licence states included in analysis 10.
TOP_COLORS, TOP_STATES = 10, 25


def male_death_count(
    spark: SparkSession, source: Source, more_than: int = 2
) -> DataFrame:
    """Analysis 1: count the male person rows whose own death count exceeds ``more_than``."""
    persons = load_table(spark, source, "primary_person")
    males = persons.filter(row.is_male() & (parse_count("death_cnt") > more_than))
    return males.agg(count("*").alias("NO_OF_MALE_KILLED"))


def two_wheeler_count(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 2: count the two-wheeler vehicle rows, with or without a charge."""
    two_wheelers = load_table(spark, source, "unit").filter(row.is_two_wheeler())
    return two_wheelers.agg(count("*").alias("NO_OF_TWO_WHEELERS_BOOKED_FOR_CRASHES"))


def fatal_no_airbag_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count same-crash (vehicle, person killed with no airbag deployed) pairs per make."""
    units, persons = load_tables(spark, source, "unit", "primary_person")
    return count_matches(
        "crash_id",
        units.filter(row.has_make()).select("crash_id", "veh_make_id"),
        persons.filter(row.was_killed() & row.airbag_not_deployed()).select("crash_id"),
    )


def leading_fatal_makes(pair_counts: DataFrame, k: int = 5) -> DataFrame:
    """Build the result of analysis 3 from the ``matches`` per make."""
    top_makes = top_k(pair_counts, k, "matches", "veh_make_id")
    return top_makes.select(col("veh_make_id").alias("VEH_MAKE_ID"))


def fatal_no_airbag_makes(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Analysis 3: return the top makes in crashes where someone died with no airbag deployed."""
    return leading_fatal_makes(fatal_no_airbag_pairs(spark, source), k)


def licensed_hit_and_run_count(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 4: count the hit-and-run crashes with a licensed person in any vehicle."""
    units, persons = load_tables(spark, source, "unit", "primary_person")
    crashes = keys_where(units, row.hit_and_run(), "crash_id").join(
        keys_where(persons, row.has_valid_licence(), "crash_id"), "crash_id"
    )
    return crashes.agg(count("*").alias("NO_OF_VEHICLES"))


def states_without_females(spark: SparkSession, source: Source) -> DataFrame:
    """Count people per licence state in crashes that involve no females."""
    persons = load_table(spark, source, "primary_person")
    return (
        count_in_groups_without(
            persons, "crash_id", row.is_female(), "drvr_lic_state_id"
        )
        .groupBy("drvr_lic_state_id")
        .agg(F.sum("row_count").alias("person_count"))
    )


def leading_state(state_counts: DataFrame) -> DataFrame:
    """Build the result of analysis 5 from the ``person_count`` per state."""
    top_state = top_k(state_counts, 1, "person_count", "drvr_lic_state_id")
    return top_state.toDF("DRVR_LIC_STATE_ID", "accident_count")


def top_state_without_females(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 5: return the licence state with the most people in crashes without females."""
    return leading_state(states_without_females(spark, source))


def casualties_by_make(spark: SparkSession, source: Source) -> DataFrame:
    """Sum injuries and deaths per known make.

    A row contributes only if both counts are parseable, and fractions are truncated only after
    summing. Rows are pre-aggregated by raw value, so each distinct value is parsed once per make.
    """
    count_cols = ["tot_injry_cnt", "death_cnt"]
    is_parseable = is_number("tot_injry_cnt") & is_number("death_cnt")
    value_counts = (
        load_table(spark, source, "unit")
        .filter(row.has_make())
        .groupBy("veh_make_id", *count_cols)
        .count()
        .withColumn("number", explode_outer(when(is_parseable, array(*count_cols))))
    )
    return truncated_sum(
        value_counts, "veh_make_id", "number", times="count", name="total"
    )


def casualty_makes(
    spark: SparkSession, source: Source, first: int = 3, last: int = 5
) -> DataFrame:
    """Analysis 6: return the makes ranked ``first`` to ``last`` by injuries plus deaths."""
    totals = casualties_by_make(spark, source)
    return rank_slice(totals, first, last, "total", "veh_make_id").toDF(
        "VEH_MAKE_ID", "TOTAL"
    )


def style_ethnicity_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count same-crash (vehicle, person) pairs per body style and ethnic group."""
    units, persons = load_tables(spark, source, "unit", "primary_person")
    return count_matches(
        "crash_id",
        units.select("crash_id", "veh_body_styl_id"),
        persons.select("crash_id", "prsn_ethnicity_id"),
    )


def leading_ethnicities(pair_counts: DataFrame) -> DataFrame:
    """Build the result of analysis 7 from the ``matches`` per body style and ethnic group."""
    top_ethnicities = top_per_group(pair_counts, "veh_body_styl_id", "matches")
    return top_ethnicities.drop("matches").toDF("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


def top_ethnicity_by_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 7: return the top ethnic group in the crashes of each body style, including ties."""
    return leading_ethnicities(style_ethnicity_pairs(spark, source))


def leading_zips(pair_counts: DataFrame, k: int = 5) -> DataFrame:
    """Build the result of analysis 8 from the ``matches`` per ZIP code."""
    return top_k(pair_counts, k, "matches", "drvr_zip").select(
        col("drvr_zip").alias("DRVR_ZIP"),
        col("matches").cast("bigint").alias("CRASH_COUNT"),
    )


def alcohol_crash_zips(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Analysis 8: return the ZIP codes with the most (car, alcohol-positive person) pairs."""
    units, persons = load_tables(spark, source, "unit", "primary_person")
    pair_counts = count_matches(
        "crash_id",
        units.filter(row.is_listed_car()).select("crash_id"),
        persons.filter(row.alcohol_positive()).select("crash_id", "drvr_zip").dropna(),
    )
    return leading_zips(pair_counts, k)


def insured_severe_crashes(spark: SparkSession, source: Source) -> DataFrame:
    """Analysis 9: find crashes with 'NONE' in damages and a severely damaged insured vehicle."""
    units, damages = load_tables(spark, source, "unit", "damages")
    severe_crashes = keys_where(
        units, row.is_insured() & row.severely_damaged(), "crash_id"
    )
    no_damage_crashes = keys_where(damages, row.nothing_damaged(), "crash_id")
    return severe_crashes.join(no_damage_crashes, "crash_id").toDF("CRASH_ID")


def leading_speeding_makes(
    make_color_counts: DataFrame, k: int = 5, colors: int = TOP_COLORS
) -> DataFrame:
    """Build the result of analysis 10 from the ``pairs`` and ``triples`` per make and colour."""
    color_counts = make_color_counts.groupBy("veh_color_id").agg(
        F.sum("pairs").alias("pairs")
    )
    make_counts = (
        make_color_counts.filter(col("triples") > 0)
        .join(
            top_k_labels(color_counts, colors, "pairs", "veh_color_id"),
            "veh_color_id",
            "left_semi",
        )
        .groupBy("veh_make_id")
        .agg(F.sum("triples").cast("bigint").alias("count"))
    )
    return top_k(make_counts, k, "count", "veh_make_id").toDF("VEH_MAKE_ID", "count")


def speeding_makes(
    spark: SparkSession,
    source: Source,
    k: int = 5,
    colors: int = TOP_COLORS,
    states: int = TOP_STATES,
) -> DataFrame:
    """Analysis 10: return the top makes by (speeding charge, licensed person, vehicle) triples.

    The person must come from one of the states with the most people, and the vehicle must have
    one of the colours with the most (vehicle, licensed person) pairs. One join yields both the
    pair and triple counts per make and colour; the colours are then ranked from that small table.
    """
    charges, persons, units = load_tables(
        spark, source, "charges", "primary_person", "unit"
    )
    top_states = most_frequent_labels(persons, states, "drvr_lic_state_id")
    licensed = (
        persons.filter(row.has_standard_licence())
        .join(
            top_states.withColumn("from_top_state", lit(True)),
            "drvr_lic_state_id",
            "left",
        )
        .select("crash_id", "from_top_state", lit(True).alias("licensed"))
    )
    speeding = charges.filter(row.mentions_speed()).select(
        "crash_id", lit(True).alias("speeding")
    )
    counts_per_crash = (
        union_by_name(licensed, speeding)
        .groupBy("crash_id")
        .agg(
            *(
                count(flag).alias(flag)
                for flag in ("licensed", "from_top_state", "speeding")
            )
        )
        .filter(col("licensed") > 0)
    )
    triple_count = product_of_counts("count", "from_top_state", "speeding")
    make_color_counts = checkpoint(
        units.groupBy("crash_id", "veh_make_id", "veh_color_id")
        .count()
        .join(counts_per_crash, "crash_id")
        .groupBy("veh_make_id", "veh_color_id")
        .agg(
            F.sum(product_of_counts("count", "licensed")).alias("pairs"),
            F.sum(when(col("speeding") > 0, triple_count)).alias("triples"),
        )
    )
    return leading_speeding_makes(make_color_counts, k, colors)
