"""Build reusable derived tables from the source data.

Each job overwrites the Parquet table at ``output``, or writes to scratch space, and returns it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from roadlens.functions import conditions as row
from roadlens.functions.aggregates import any_row, total
from roadlens.functions.numbers import parse_count, parse_damage_level
from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import find_hot_keys, lookup
from roadlens.sources.files import overwrite_table
from roadlens.sources.schemas import PERSON_KEY, VEHICLE_KEY
from roadlens.sources.tables import Source, load_table, load_tables


def crash_summary_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per crash with its timestamp, per-table row counts, casualties and flags.

    The source data has no crash-level table.
    """
    units, persons, charges, damages = load_tables(
        spark, source, "unit", "primary_person", "charges", "damages"
    )
    facts = union_by_name(
        units.select(
            "crash_id",
            "crash_ts",
            lit(True).alias("unit_rows"),
            parse_count("tot_injry_cnt").alias("injuries"),
            parse_count("death_cnt").alias("deaths"),
            row.hit_and_run().alias("hit_and_run"),
        ),
        persons.select(
            "crash_id",
            "crash_ts",
            lit(True).alias("person_rows"),
            row.alcohol_positive().alias("alcohol"),
            row.is_female().alias("female_involved"),
        ),
        charges.select(
            "crash_id",
            lit(True).alias("charge_rows"),
            row.mentions_speed().alias("speeding"),
        ),
        damages.select(
            "crash_id",
            lit(True).alias("damage_rows"),
            (~row.nothing_damaged()).alias("property_damaged"),
        ),
    )
    count_cols = ["unit_rows", "person_rows", "charge_rows", "damage_rows"]
    flag_cols = [
        "hit_and_run",
        "alcohol",
        "female_involved",
        "speeding",
        "property_damaged",
    ]
    crashes = (
        facts.dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(
            F.min("crash_ts").alias("crash_ts"),
            *(count(column).alias(column) for column in count_cols),
            (total("injuries") + total("deaths")).alias("casualties"),
            *(any_row(column).alias(column) for column in flag_cols),
        )
    )
    return overwrite_table(crashes, output)


def _joined_labels(list_name: str) -> Column:
    entries = F.filter("labels", lambda entry: entry["list"] == list_name)
    return when(size(entries) > 0, array_join(entries["label"], "|")).alias(list_name)


def _vehicle_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Collect distinct makes, endorsements and restrictions per vehicle, sorted and joined by '|'.

    Partial aggregation deduplicates labels before the shuffle, so the aggregation state scales
    with the output (a vehicle's distinct labels) rather than its input row count.
    """
    list_sources = {
        "make_list": ("unit", "veh_make_id"),
        "endorsement_list": ("endorsements", "drvr_lic_endors_id"),
        "restriction_list": ("restrictions", "drvr_lic_restric_id"),
    }
    label_dfs = (
        load_table(spark, source, table)
        .filter(~col(column).isin("NA", "NONE"))
        .select(*VEHICLE_KEY, lit(name).alias("list"), col(column).alias("label"))
        for name, (table, column) in list_sources.items()
    )
    return (
        union_by_name(*label_dfs)
        .groupBy(VEHICLE_KEY)
        .agg(sort_array(collect_set(struct("list", "label"))).alias("labels"))
        .select(*VEHICLE_KEY, *map(_joined_labels, list_sources))
    )


def driver_record_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per driver per crash: fatality flag, charge count, make and licence details."""
    persons, charges = load_tables(spark, source, "primary_person", "charges")
    driver_rows = persons.filter(row.was_driving()).dropna(subset=PERSON_KEY)
    charge_counts = charges.groupBy(PERSON_KEY).agg(
        count_distinct("charge").alias("charge_count")
    )
    drivers = (
        driver_rows.groupBy(PERSON_KEY)
        .agg(any_row(row.was_killed()).alias("killed"))
        .join(charge_counts, PERSON_KEY, "left")
        .fillna(0, "charge_count")
    )
    hot_keys = find_hot_keys(driver_rows, VEHICLE_KEY)
    records = lookup(drivers, _vehicle_lists(spark, source), VEHICLE_KEY, hot=hot_keys)
    return overwrite_table(records, output)


def typed_unit_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the counts and damage levels of every vehicle row into numeric columns.

    ``unreadable`` flags rows with a non-null count that cannot be parsed.
    """
    count_cols = {"injuries": "tot_injry_cnt", "deaths": "death_cnt"}
    invalid_injuries, invalid_deaths = (
        col(raw).isNotNull() & col(parsed).isNull()
        for parsed, raw in count_cols.items()
    )
    typed_units = (
        load_table(spark, source, "unit")
        .withColumns({parsed: parse_count(raw) for parsed, raw in count_cols.items()})
        .select(
            *VEHICLE_KEY,
            upper("veh_body_styl_id").alias("body_style"),
            *count_cols,
            (col("injuries").cast("bigint") + col("deaths")).alias("casualties"),
            parse_damage_level("veh_dmag_scl_1_id").alias("level_1"),
            parse_damage_level("veh_dmag_scl_2_id").alias("level_2"),
            (invalid_injuries | invalid_deaths).alias("unreadable"),
        )
    )
    return overwrite_table(typed_units, output)


def _filter_state_changes(
    reports: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    previous_state = lag("state").over(
        Window.partitionBy(*partition_cols).orderBy("received_ts")
    )
    flagged = reports.withColumn("changed", ~col("state").eqNullSafe(previous_state))
    return flagged.filter("changed").drop("changed")


def injury_history_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each person's reported injury severity and death count.

    A version is valid from ``valid_from`` up to ``valid_to``, which is null for the current one.
    Ties on ``received_ts`` resolve to the greatest (death count, severity) pair. To limit skew,
    consecutive duplicates are first dropped within each day, so a person with many reports sends
    only their changes to a single task.
    """
    max_state = F.max(struct("death_cnt", "prsn_injry_sev_id")).alias("state")
    report_key = [*PERSON_KEY, "received_ts"]
    persons = load_table(spark, source, "primary_person")
    reports = persons.dropna(subset=report_key).groupBy(report_key).agg(max_state)
    daily_changes = _filter_state_changes(
        reports, *PERSON_KEY, col("received_ts").cast("date")
    )
    person_window = Window.partitionBy(PERSON_KEY).orderBy("received_ts")
    versions = _filter_state_changes(daily_changes, *PERSON_KEY).select(
        *PERSON_KEY,
        row_number().over(person_window).alias("version"),
        *("state.prsn_injry_sev_id", "state.death_cnt"),
        col("received_ts").alias("valid_from"),
        lead("received_ts").over(person_window).alias("valid_to"),
    )
    return overwrite_table(versions, output)
