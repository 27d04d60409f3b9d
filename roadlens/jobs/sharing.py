"""Data sharing jobs: tables partitioned by crash month, and de-identified person records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring,
    when,
)

from roadlens.concurrency import map_concurrently
from roadlens.functions.times import month_of
from roadlens.jobs.cleaning import clean_table
from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import lookup, lookup_with_auto_broadcast
from roadlens.operators.sieve import sieve_of_keys
from roadlens.sources.files import (
    read_parquet_or_empty,
    overwrite_partitioned_table,
    write_files,
)
from roadlens.sources.schemas import PERSON_KEY, TABLES, schema_of
from roadlens.sources.scratch import materialize, create_scratch_folder
from roadlens.sources.tables import Source, load_table, load_tables

# Tables that have a crash timestamp column.
_TIMESTAMPED_TABLES = ("unit", "primary_person")
_OUTCOME_COLUMNS = "prsn_type_id prsn_injry_sev_id prsn_airbag_id prsn_rest_id prsn_alc_rslt_id".split()
# ZIP code digits retained at each release level. The next level suppresses all quasi-identifiers.
_ZIP_DIGITS = {1: 5, 2: 3, 3: 0}
_SUPPRESSED_LEVEL = 4


def _crash_months(*tables: DataFrame) -> DataFrame:
    """Return each dated crash's earliest month, flagged ``mixed`` unless all its rows share it."""
    rows = union_by_name(
        *(
            table.select("crash_id", month_of("crash_ts").alias("own"))
            for table in tables
        )
    )
    is_mixed = (F.min("own") != F.max("own")) | bool_or(col("own").isNull())
    return (
        rows.dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(F.min("own").alias("crash_month"), is_mixed.alias("mixed"))
        .dropna(subset="crash_month")
    )


def tables_by_crash_month(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the six tables partitioned by crash month and return per-partition statistics.

    A crash's month comes from the earliest timestamp in its vehicle and person rows, and all its
    rows go to that partition regardless of their own timestamps. Rows with no known crash or crash
    time go to the null partition. The ``output`` folder can be used as a source, and
    :func:`open_period` reads a range of months from it.

    Vehicle and person rows are the widest, so they are written without a shuffle when all such
    rows of a crash share a month. Only the remaining rows are shuffled to look up their month.
    """
    output = output or create_scratch_folder(spark, "by-month")
    loaded = zip(TABLES, load_tables(spark, source, *TABLES), strict=True)
    tables = {name: table.drop("crash_month") for name, table in loaded}
    months = materialize(_crash_months(*(tables[name] for name in _TIMESTAMPED_TABLES)))
    mixed_crashes = months.filter("mixed").drop("mixed")
    key_filter = sieve_of_keys(mixed_crashes, ["crash_id"])

    def join_month(table: DataFrame) -> DataFrame:
        return lookup(table, months.drop("mixed"), ["crash_id"]).hint(
            "rebalance", "crash_month"
        )

    def derive_month(table: DataFrame) -> DataFrame:
        row_month = when(col("crash_id").isNotNull(), month_of("crash_ts"))
        maybe_mixed, consistent = key_filter.split(table)
        joined = lookup(maybe_mixed, mixed_crashes, ["crash_id"])
        joined = joined.withColumn("crash_month", coalesce("crash_month", row_month))
        return union_by_name(
            consistent.withColumn("crash_month", row_month),
            joined.hint("rebalance", "crash_month"),
        )

    def write_table(name: str) -> DataFrame:
        table = tables[name]
        add_month = derive_month if name in _TIMESTAMPED_TABLES else join_month
        with_month = add_month(table).select(*table.columns, "crash_month")
        stored = overwrite_partitioned_table(
            with_month, f"{output}/{name}.parquet", "crash_month"
        )
        return stored.withColumn("table_name", lit(name))

    return (
        union_by_name(*map_concurrently(spark, write_table, TABLES))
        .groupBy("table_name", "crash_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("crash_id").alias("crash_count"),
            F.max("received_ts").alias("last_received_ts"),
        )
    )


def open_period(spark: SparkSession, folder: str, first: date, last: date) -> Source:
    """Return the crash month partitions from ``first`` to ``last``, inclusive, as a source."""
    in_period = col("crash_month").between(first.replace(day=1), last)

    def read_partitions(name: str) -> DataFrame:
        schema = schema_of(name).add("crash_month", "date").toDDL()
        return read_parquet_or_empty(spark, f"{folder}/{name}.parquet", schema).filter(
            in_period
        )

    return {name: read_partitions(name).drop("crash_month") for name in TABLES}


def _quasi_identifiers() -> Column:
    age = regexp_extract("prsn_age", r"\A0*([0-9]{1,2})([.][0-9]*)?\z", 1).try_cast(
        "int"
    )
    return struct(
        when(col("drvr_zip").rlike(r"\A[0-9]{5}\z"), col("drvr_zip")).alias("zip_area"),
        (age - age % 10).alias("age_band"),
        "prsn_gndr_id",
        "prsn_ethnicity_id",
    )


def _plan_generalization(groups: DataFrame, min_group: int) -> DataFrame:
    """Choose the release level and generalized values for each counted ``traits`` combination."""
    is_unassigned = col("release").isNull()
    groups = groups.withColumn("release", lit(None))
    for level, digits in _ZIP_DIGITS.items():
        zip_prefix = nullif(substring("traits.zip_area", 1, digits), lit(""))
        generalized = col("traits").withField("zip_area", zip_prefix).alias("shown")
        size = F.sum(when(is_unassigned, col("count"))).over(
            Window.partitionBy(generalized)
        )
        candidate = struct(generalized, lit(level).alias("level"), "size")
        release = coalesce("release", when(col("size") >= min_group, candidate))
        groups = groups.withColumn("size", size).withColumn("release", release)
    return groups.drop("size")


def person_release_file(
    spark: SparkSession, source: Source, output: str | None = None, min_group: int = 5
) -> DataFrame:
    """Write cleaned, de-identified person records as CSV, without ids or timestamps.

    The quasi-identifiers are ZIP code, ten-year age band, gender and ethnicity. Each record is
    generalized to the first level at which at least ``min_group`` unassigned records share the same
    values: level 1 keeps all of them, level 2 truncates the ZIP code to three digits, and level 3
    suppresses it. Remaining records get level 4, which suppresses all quasi-identifiers. Levels are
    computed from counts per combination, so a group's records are never gathered in a single task.
    """
    persons = clean_table("primary_person", load_table(spark, source, "primary_person"))
    valid_persons = persons.dropna(subset=PERSON_KEY)
    records = materialize(
        valid_persons.select(_quasi_identifiers().alias("traits"), *_OUTCOME_COLUMNS)
    )
    plan = materialize(
        _plan_generalization(records.groupBy("traits").count(), min_group)
    )
    suppressed_count = plan.filter(col("release").isNull()).agg(F.sum("count")).scalar()
    released = lookup_with_auto_broadcast(
        records, plan.drop("count"), ["traits"]
    ).select(
        "release.shown.*",
        coalesce("release.level", lit(_SUPPRESSED_LEVEL)).alias("release_level"),
        coalesce("release.size", suppressed_count).alias("group_size"),
        *_OUTCOME_COLUMNS,
    )
    # Sort so that row order does not reveal which records belong to the same crash.
    sorted_records = released.sortWithinPartitions(released.columns)
    write_files(
        sorted_records, output or create_scratch_folder(spark, "release"), "csv"
    )
    return released
