"""Drill-down queries that trace each report result back to its source rows.

Each analysis returns a single number or a short list. These queries expose the intermediate steps:
which rows passed the filters, how raw values were parsed, and the full ranking before the limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    upper,
)

from roadlens.functions import conditions as row
from roadlens.functions.numbers import (
    casualties,
    damage_level,
    parse_count,
    parse_damage_level,
)
from roadlens.operators.counting import count_matches, keys_where
from roadlens.operators.frames import union_by_name
from roadlens.operators.ranking import (
    most_frequent_labels,
    add_global_row_number,
    rank_order,
    rank_slice,
    dense_rank_within_group,
    top_k,
    top_per_group,
)
from roadlens.plans import analyses
from roadlens.sources.schemas import CHARGE_FIELDS, PERSON_KEY, TABLES, VEHICLE_KEY
from roadlens.sources.tables import Source, load_table, load_tables

# Damage labels that intentionally have no level.
UNRATED_DAMAGE = ["INVALID VALUE", "NA", "NO DAMAGE"]

# Demographic columns, which describe a person rather than their crash outcome.
PERSONAL_DETAILS = ["prsn_age", "prsn_gndr_id", "prsn_ethnicity_id", "drvr_zip"]


def _rename_match_count(name: str, match_counts: DataFrame) -> DataFrame:
    return match_counts.withColumn(name, col("matches").cast("bigint")).drop("matches")


# Input tables


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each input table."""
    row_counts = (
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in zip(TABLES, load_tables(spark, source, *TABLES), strict=True)
    )
    return union_by_name(*row_counts)


def vehicle_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the make, style and colour used to rank vehicle rows, without the vehicle number."""
    units = load_table(spark, source, "unit")
    return units.select(*VEHICLE_KEY, "veh_make_id", "veh_body_styl_id", "veh_color_id")


def persons_without_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return person rows without age, gender, ethnicity and ZIP code, to share with the report."""
    return load_table(spark, source, "primary_person").drop(*PERSONAL_DETAILS)


# Analyses 1 and 2: male deaths and two-wheelers


def males_with_high_death_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the person rows counted by analysis 1."""
    persons = load_table(spark, source, "primary_person")
    filtered = persons.filter(row.is_male() & (parse_count("death_cnt") > 2))
    return filtered.select(*PERSON_KEY, "death_cnt", "prsn_injry_sev_id")


def death_count_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Count person rows per raw death count value, and add the parsed number."""
    persons = load_table(spark, source, "primary_person")
    value_counts = persons.groupBy("death_cnt").agg(count("*").alias("person_count"))
    return value_counts.withColumn("deaths", parse_count("death_cnt"))


def two_wheeler_styles(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the analysis 2 count by upper-cased body style."""
    return (
        load_table(spark, source, "unit")
        .filter(row.is_two_wheeler())
        .groupBy(upper("veh_body_styl_id").alias("body_style"))
        .agg(count("*").alias("unit_count"))
    )


# Analysis 3: deaths without an airbag


def deaths_without_airbag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the person rows used by analysis 3, including passengers."""
    persons = load_table(spark, source, "primary_person")
    deaths = persons.filter(row.was_killed() & row.airbag_not_deployed())
    return deaths.select(*PERSON_KEY, "prsn_type_id", "prsn_rest_id")


def fatal_no_airbag_crashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the analysis 3 pair count per crash and make: vehicle rows times death rows."""
    vehicle_counts = (
        load_table(spark, source, "unit")
        .filter(row.has_make())
        .groupBy("crash_id", "veh_make_id")
        .agg(count("*").alias("unit_rows"))
    )
    deaths_by_crash = deaths_without_airbag(spark, source).groupBy("crash_id")
    joined = vehicle_counts.join(
        deaths_by_crash.agg(count("*").alias("death_rows")), "crash_id"
    )
    return joined.withColumn("pairs", col("unit_rows") * col("death_rows"))


def fatal_no_airbag_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full make ranking of analysis 3, with the pair counts that it omits."""
    pair_counts = _rename_match_count(
        "pairs", analyses.fatal_no_airbag_pairs(spark, source)
    )
    return pair_counts.orderBy(rank_order("pairs", "veh_make_id"))


# Analysis 4: hit and run


def licensed_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the person rows whose licence is valid for analysis 4."""
    persons = load_table(spark, source, "primary_person")
    return persons.filter(row.has_valid_licence()).select(
        *PERSON_KEY, "drvr_lic_type_id"
    )


def hit_and_run_crashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids of hit-and-run crashes, regardless of licence status."""
    return keys_where(load_table(spark, source, "unit"), row.hit_and_run(), "crash_id")


def hit_and_run_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count all hit-and-run vehicle rows and crashes. Analysis 4 counts a subset of these."""
    hit_and_run_units = load_table(spark, source, "unit").filter(row.hit_and_run())
    return hit_and_run_units.agg(
        count("*").alias("unit_rows"), count_distinct("crash_id").alias("crashes")
    )


# Analysis 5: crashes without females


def genders_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count male and female person rows per licence state; combinations with no rows are null."""
    by_state = load_table(spark, source, "primary_person").groupBy("drvr_lic_state_id")
    return by_state.pivot("prsn_gndr_id", ["MALE", "FEMALE"]).count()


def crashes_without_females(spark: SparkSession, source: Source) -> DataFrame:
    """Return the crashes included in analysis 5, with counts of people and known males."""
    return (
        load_table(spark, source, "primary_person")
        .dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(
            count("*").alias("person_count"),
            count_if(row.is_male()).alias("male"),
            count_if(row.is_female()).alias("female"),
        )
        .filter(col("female") == 0)
        .drop("female")
    )


def people_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count person rows per licence state across all crashes."""
    by_state = load_table(spark, source, "primary_person").groupBy("drvr_lic_state_id")
    return by_state.agg(count("*").alias("person_count"))


def largest_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the state with the most people overall, which may top analysis 5 by size alone."""
    return top_k(people_by_state(spark, source), 1, "person_count", "drvr_lic_state_id")


# Analysis 6: casualties by make


def vehicles_with_known_make(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vehicle rows aggregated by analysis 6, with their raw injury and death counts."""
    units = load_table(spark, source, "unit").filter(row.has_make())
    return units.select(*VEHICLE_KEY, "veh_make_id", "tot_injry_cnt", "death_cnt")


def casualty_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count vehicle rows per casualty total, to show outliers and unparseable (null) values."""
    units = load_table(spark, source, "unit")
    return units.groupBy(casualties().alias("casualties")).agg(
        count("*").alias("unit_count")
    )


def casualty_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return every make's position in the ranking from which analysis 6 selects three."""
    totals = analyses.casualties_by_make(spark, source)
    return add_global_row_number(totals, rank_order("total", "veh_make_id"), "position")


def casualty_runners_up(spark: SparkSession, source: Source) -> DataFrame:
    """Return the makes ranked sixth to tenth, to show the margin at the analysis 6 cutoff."""
    return rank_slice(
        analyses.casualties_by_make(spark, source), 6, 10, "total", "veh_make_id"
    )


# Analysis 7: ethnic groups by body style


def people_by_ethnicity_and_role(spark: SparkSession, source: Source) -> DataFrame:
    """Count person rows per ethnic group and role, as base rates for analysis 7."""
    persons = load_table(spark, source, "primary_person")
    grouped = persons.groupBy("prsn_ethnicity_id", "prsn_type_id")
    return grouped.agg(count("*").alias("person_count"))


def style_ethnicity_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count (vehicle, person) pairs per body style and ethnic group."""
    return _rename_match_count("pairs", analyses.style_ethnicity_pairs(spark, source))


def style_ethnicity_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the ethnic groups within each body style; analysis 7 keeps rank 1."""
    counts = style_ethnicity_counts(spark, source)
    return counts.withColumn(
        "style_rank", dense_rank_within_group("veh_body_styl_id", "pairs")
    )


def top_make_by_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent make for each body style, including ties."""
    units = load_table(spark, source, "unit").filter(row.has_make())
    counts = units.groupBy("veh_body_styl_id", "veh_make_id").agg(
        count("*").alias("unit_count")
    )
    return top_per_group(counts, "veh_body_styl_id", "unit_count")


# Analysis 8: alcohol by ZIP code


def positive_tests_with_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Return the person rows that analysis 8 joins to cars."""
    positive_tests = load_table(spark, source, "primary_person").filter(
        row.alcohol_positive()
    )
    return positive_tests.filter(col("drvr_zip").isNotNull()).select(
        *PERSON_KEY, "drvr_zip"
    )


def positive_tests_by_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Count positive alcohol tests per ZIP code, before the fan-out from joining to cars."""
    by_zip = positive_tests_with_zip(spark, source).groupBy("drvr_zip")
    return by_zip.agg(count("*").alias("positive_tests"))


def zip_coverage_by_test_result(spark: SparkSession, source: Source) -> DataFrame:
    """Count people and non-null ZIP codes per alcohol test result. Analysis 8 drops null ZIPs."""
    by_result = load_table(spark, source, "primary_person").groupBy("prsn_alc_rslt_id")
    return by_result.agg(
        count("*").alias("person_count"), count("drvr_zip").alias("with_zip")
    )


def alcohol_tests_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count positive and negative tests per licence state, as more testing finds more positives."""
    by_state = load_table(spark, source, "primary_person").groupBy("drvr_lic_state_id")
    return (
        by_state.pivot("prsn_alc_rslt_id", ["Positive", "Negative"]).count().fillna(0)
    )


# Analysis 9: severe damage


def damage_label_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each label on either damage scale, with its frequency and parsed level."""
    return (
        load_table(spark, source, "unit")
        .select(explode(array("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")).alias("label"))
        .groupBy("label")
        .agg(count("*").alias("uses"))
        .withColumn("level", parse_damage_level("label"))
    )


def vehicles_with_unreadable_damage(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicle rows whose first damage label is unparseable and not in ``UNRATED_DAMAGE``."""
    scale_col = "veh_dmag_scl_1_id"
    is_unparseable = (
        ~col(scale_col).isin(UNRATED_DAMAGE) & parse_damage_level(scale_col).isNull()
    )
    return (
        load_table(spark, source, "unit")
        .filter(is_unparseable)
        .select(*VEHICLE_KEY, scale_col)
    )


def vehicle_damage_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vehicle row's insurance type, both damage labels and effective damage level."""
    return (
        load_table(spark, source, "unit")
        .select(
            *VEHICLE_KEY, "fin_resp_type_id", "veh_dmag_scl_1_id", "veh_dmag_scl_2_id"
        )
        .withColumn("damage_level", damage_level())
    )


def vehicles_near_severe_damage(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicle rows one level from crossing the severe damage threshold either way."""
    is_borderline = col("damage_level").between(
        row.MODERATE_DAMAGE, row.MODERATE_DAMAGE + 1
    )
    return vehicle_damage_levels(spark, source).filter(is_borderline)


def insured_wrecks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vehicle rows used by analysis 9: insured and severely damaged on either scale."""
    return vehicle_damage_levels(spark, source).filter(
        row.is_insured() & row.severely_damaged()
    )


def insured_severe_crash_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the crash count of analysis 9 as a single-row DataFrame."""
    return analyses.insured_severe_crashes(spark, source).agg(
        count("*").alias("crash_count")
    )


# Analysis 10: speeding


def speeding_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the charges that analysis 10 classifies as speeding."""
    return (
        load_table(spark, source, "charges")
        .filter(row.mentions_speed())
        .select(CHARGE_FIELDS)
    )


def persons_from_top_states(
    spark: SparkSession, source: Source, states: int = 25
) -> DataFrame:
    """Return the person rows that pass the licence state filter of analysis 10."""
    state_col = "drvr_lic_state_id"
    persons = load_table(spark, source, "primary_person")
    filtered = persons.join(
        most_frequent_labels(persons, states, state_col), state_col, "left_semi"
    )
    return filtered.select(*PERSON_KEY, state_col)


def top_licensed_colors(
    spark: SparkSession, source: Source, colors: int = 10
) -> DataFrame:
    """Return the top colours of analysis 10, with their (vehicle, licensed person) pair counts."""
    units, persons = load_tables(spark, source, "unit", "primary_person")
    pair_counts = count_matches(
        "crash_id",
        units.select("crash_id", "veh_color_id"),
        persons.filter(row.has_standard_licence()).select("crash_id"),
    )
    return top_k(
        _rename_match_count("pairs", pair_counts), colors, "pairs", "veh_color_id"
    )


def speeding_triples_by_make(spark: SparkSession, source: Source) -> DataFrame:
    """Count the analysis 10 triples per make, without the colour and state filters."""
    charges, persons, units = load_tables(
        spark, source, "charges", "primary_person", "unit"
    )
    triple_counts = count_matches(
        "crash_id",
        charges.filter(row.mentions_speed()).select("crash_id"),
        persons.filter(row.has_standard_licence()).select("crash_id"),
        units.select("crash_id", "veh_make_id"),
    )
    return _rename_match_count("triples", triple_counts)
