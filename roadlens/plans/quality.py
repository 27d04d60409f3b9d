"""Source data quality audits: missing values, misspellings, duplicates, orphans and conflicts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    first,
    greatest,
    inline,
    least,
    length,
    lit,
    months_between,
    posexplode,
    struct,
    when,
)

from roadlens.concurrency import map_concurrently
from roadlens.functions import conditions as row
from roadlens.functions.aggregates import total
from roadlens.functions.numbers import parse_count
from roadlens.functions.text import plain_label, unpadded
from roadlens.functions.times import month_of
from roadlens.operators.frames import local_table, union_by_name
from roadlens.operators.joins import join_on_expressions, lookup_with_auto_broadcast
from roadlens.operators.ranking import rank_order
from roadlens.operators.sieve import sieve_of_repeats
from roadlens.sources.schemas import INTENDED_KEYS, TABLES, VEHICLE_KEY
from roadlens.sources.scratch import materialize
from roadlens.sources.tables import Source, load_table, load_tables, text_columns

# Sentinel strings that represent a missing value.
PLACEHOLDERS = ["NA", "UNKNOWN", "INVALID VALUE"]

# Label columns that the report filters or groups by exact value.
REPORT_LABELS = {
    "unit": ["veh_make_id", "veh_body_styl_id", "veh_color_id", "veh_hnr_fl"],
    "primary_person": [
        "prsn_gndr_id",
        "prsn_injry_sev_id",
        "prsn_airbag_id",
        "prsn_alc_rslt_id",
        "drvr_lic_type_id",
        "drvr_lic_state_id",
    ],
}


def _unpivot_columns(
    table: DataFrame, columns: list[str], start_index: int
) -> DataFrame:
    """Unpivot to one row per value, identifying columns by index to reduce shuffle size."""
    values = array(*(col(f"`{column}`").cast("string") for column in columns))
    unpivoted = table.select(posexplode(values).alias("number", "value"))
    return unpivoted.withColumn("number", col("number") + start_index)


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each text column: null, placeholder and exact distinct counts, and maximum length.

    Each table is scanned once, and all metrics derive from a single count by column and value.
    """
    qualified_names, unpivoted = [], []
    for name, table in zip(TABLES, load_tables(spark, source, *TABLES)):
        unpivoted.append(
            _unpivot_columns(table, text_columns(table), len(qualified_names))
        )
        qualified_names += [(name, column) for column in text_columns(table)]
    value, row_count = col("value"), col("count")
    metrics = (
        union_by_name(*unpivoted)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            F.sum(when(value.isin(PLACEHOLDERS), row_count)).alias("placeholder_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    column_lookup = local_table(
        spark,
        [(index, *name) for index, name in enumerate(qualified_names)],
        "number int, table_name string, column_name string",
    )
    return (
        column_lookup.join(metrics, "number", "left")
        .fillna(0, ["row_count", "null_count", "placeholder_count", "distinct_count"])
        .drop("number")
    )


def spelling_variants(*tables: DataFrame) -> DataFrame:
    """Find the spellings in each column that differ from their label's most frequent spelling."""
    labels = (
        table.unpivot([], table.columns, "column_name", "spelling") for table in tables
    )
    frequency_window = Window.partitionBy(
        "column_name", plain_label("spelling")
    ).orderBy(rank_order("row_count", "spelling"))
    return (
        union_by_name(*labels)
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .select(
            "column_name",
            "spelling",
            first("spelling").over(frequency_window).alias("usual_spelling"),
            "row_count",
            first("row_count").over(frequency_window).alias("usual_row_count"),
        )
        .filter(col("spelling") != col("usual_spelling"))
    )


def label_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find report labels that differ from their most frequent spelling only in case or whitespace.

    The report matches labels exactly, so these rows fail its filters or form separate groups.
    """
    tables = (
        load_table(spark, source, name).select(REPORT_LABELS[name])
        for name in REPORT_LABELS
    )
    return spelling_variants(*tables)


def crash_id_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find crash ids that match the unit table only without padding, and count the lost join pairs.

    The output keeps both raw ids. ``orphaned`` is true if an exact join matches no vehicle.
    Rows are pre-aggregated by raw id, and only crashes with a padded id variant are joined.
    """
    tagged_tables = (
        table.select(lit(name).alias("table_name"), "crash_id")
        for name, table in zip(TABLES, load_tables(spark, source, *TABLES))
    )
    ids = union_by_name(*tagged_tables).withColumn("bare", unpadded("crash_id"))
    affected_ids = materialize(ids.filter("crash_id != bare").select("bare").distinct())
    id_counts = materialize(
        lookup_with_auto_broadcast(ids, affected_ids, ["bare"], "left_semi")
        .groupBy("table_name", "crash_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "orphaned", expr("every(table_name != 'unit') OVER (PARTITION BY crash_id)")
        )
    )
    unit_id_counts = id_counts.filter("table_name = 'unit'").select(
        "crash_id", "row_count"
    )
    matched = join_on_expressions(
        id_counts.filter("table_name != 'unit'"),
        unit_id_counts.toDF("unit_crash_id", "unit_rows"),
        [(unpadded("crash_id"), unpadded("unit_crash_id"))],
    )
    return matched.filter("crash_id != unit_crash_id").select(
        *("table_name", "crash_id", "unit_crash_id", "row_count", "unit_rows"),
        (col("row_count") * col("unit_rows")).alias("lost_pairs"),
        "orphaned",
    )


def _link_status_counts(name: str) -> list[Column]:
    """Build structs with the named table's linked and orphan row counts for one crash."""
    orphan_status = (
        when(col("crash_id").isNull(), "no_crash_id")
        .when(col("unit") == 0, "unknown_crash")
        .otherwise("unknown_unit")
    )
    crash_exists = col("crash_id").isNotNull() & (col("unit") > 0)
    linked = when(crash_exists, col(f"{name}_placed")).otherwise(0)
    return [
        struct(
            lit(name).alias("table_name"),
            status.alias("status"),
            count.alias("row_count"),
        )
        for status, count in (
            (lit("linked"), linked),
            (orphan_status, col(name) - linked),
        )
    ]


def orphan_rows_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's rows that match a reported vehicle, and its orphan rows by reason.

    Joins silently drop orphan rows. All six tables are aggregated together by vehicle and
    then by crash, which takes two shuffles and no join.
    """
    tagged = []
    for name, table in zip(TABLES, load_tables(spark, source, *TABLES)):
        key = ["crash_id"] if name == "damages" else VEHICLE_KEY
        tagged.append(table.select(*key, lit(True).alias(name)))
    vehicles = (
        union_by_name(*tagged)
        .groupBy(VEHICLE_KEY)
        .agg(*(F.count(t).alias(t) for t in TABLES))
    )

    unit_exists = col("unit_nbr").isNotNull() & (col("unit") > 0)
    audited = [name for name in TABLES if name != "unit"]
    # Property damage is recorded at crash level, so it needs no matching vehicle.
    matched = {
        name: when(unit_exists | (name == "damages"), col(name)) for name in audited
    }
    crashes = vehicles.groupBy("crash_id").agg(
        *(F.sum(name).alias(name) for name in TABLES),
        *(total(count).alias(f"{name}_placed") for name, count in matched.items()),
    )
    statuses = array(
        *(status for name in audited for status in _link_status_counts(name))
    )
    return (
        crashes.select("crash_id", inline(statuses))
        .filter(col("row_count") > 0)
        .groupBy("table_name", "status")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("crash_id").alias("crash_count"),
        )
    )


def _find_duplicate_candidates(table: DataFrame, key: list[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys, without shuffling the rows."""
    candidates, _ = sieve_of_repeats(table, key).split(table)
    return candidates


def _count_duplicates(name: str, table: DataFrame) -> DataFrame:
    """Count duplicates by full row, then ignoring ``received_ts``, then by intended key.

    Comparing wide rows is expensive, and rows with a unique key cannot be duplicates, so they are
    filtered out first. Tables with ``received_ts`` but no key use their other columns as the key
    for this pre-filter. Tables with neither skip it, as their rows are barely wider than a hash.
    """
    key = INTENDED_KEYS.get(name)
    columns = [f"`{column}`" for column in table.columns]
    data_cols = [column for column in columns if column != "`received_ts`"]
    has_received_ts = "received_ts" in table.columns
    groups = (
        (
            _find_duplicate_candidates(table, key or data_cols)
            if key or has_received_ts
            else table
        )
        .groupBy(columns)
        .agg(F.count("*").alias("rows"), lit(1).alias("distinct_rows"))
    )
    sum_exprs = [
        F.sum(count_col).alias(count_col) for count_col in ("rows", "distinct_rows")
    ]
    if has_received_ts:
        groups = groups.groupBy(data_cols).agg(*sum_exprs)
    groups = groups.withColumn("versions", lit(1))
    conflict_count = lit(None).cast("bigint")
    if key:
        groups = groups.groupBy(key).agg(
            *sum_exprs, F.sum("versions").alias("versions")
        )
        conflict_count = count_if((col("versions") > 1) & concat(*key).isNotNull())
    metrics = groups.agg(
        (total("rows") - total("distinct_rows")).alias("exact_copies"),
        (total("distinct_rows") - total("versions")).alias("resent_copies"),
        conflict_count.alias("conflicting_keys"),
    )
    row_count = table.agg(F.count("*")).scalar()
    return metrics.select(
        lit(name).alias("table_name"), row_count.alias("row_count"), "*"
    )


def repeated_rows_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact duplicates, resent rows and keys with conflicting versions in each table."""
    tables = zip(TABLES, load_tables(spark, source, *TABLES), strict=True)
    return union_by_name(
        *map_concurrently(spark, lambda args: _count_duplicates(*args), tables)
    )


def death_count_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find crashes whose death totals differ across vehicle rows, person rows and injury labels.

    Rows that report no death cannot affect any total, so they are filtered out before the shuffle.
    """
    units, persons = load_tables(spark, source, "unit", "primary_person")
    deaths = parse_count("death_cnt")
    reports = union_by_name(
        units.filter(deaths != 0).select("crash_id", deaths.alias("unit_deaths")),
        persons.filter((deaths != 0) | row.was_killed()).select(
            "crash_id", deaths.alias("person_deaths"), row.was_killed().alias("killed")
        ),
    )
    count_cols = ["unit_deaths", "person_deaths", "killed_rows"]
    return (
        reports.dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(
            total("unit_deaths").alias("unit_deaths"),
            total("person_deaths").alias("person_deaths"),
            count_if("killed").alias("killed_rows"),
        )
        .filter(least(*count_cols) != greatest(*count_cols))
    )


def report_arrival_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count vehicle rows by crash month and arrival lag in months, with the cumulative share.

    Older months indicate how much late-arriving data a recent month is still missing. A negative
    lag indicates a mistyped timestamp.
    """
    crash_month = month_of("crash_ts")
    lag_months = months_between(month_of("received_ts"), crash_month).cast("int")
    month_window = Window.partitionBy("crash_month")
    cumulative_count = F.sum("report_count").over(month_window.orderBy("months_later"))
    return (
        load_table(spark, source, "unit")
        .dropna(subset=["crash_ts", "received_ts"])
        .groupBy(crash_month.alias("crash_month"), lag_months.alias("months_later"))
        .agg(F.count("*").alias("report_count"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("report_count").over(month_window)
        )
    )
