"""Fix the data quality issues found by the audits and measure their impact on the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct, when

from roadlens.concurrency import map_concurrently
from roadlens.functions.text import plain_label, repaired_zip, unpadded
from roadlens.jobs.report import crash_report
from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.operators.sieve import sieve_of_repeats
from roadlens.plans.quality import REPORT_LABELS, spelling_variants
from roadlens.sources.files import overwrite_table
from roadlens.sources.schemas import INTENDED_KEYS, TABLES
from roadlens.sources.scratch import checkpoint, materialize, create_scratch_folder
from roadlens.sources.tables import Source, load_table

# Labels that the report matches exactly or groups by, normalized to their most frequent spelling.
NORMALIZED_LABEL_COLUMNS = {
    "unit": REPORT_LABELS["unit"],
    "primary_person": [*REPORT_LABELS["primary_person"], "prsn_ethnicity_id"],
}
# Columns with a canonical format. The report searches the first three for uppercase keywords.
COLUMN_CLEANERS = {
    "fin_resp_type_id": plain_label,
    "damaged_property": plain_label,
    "charge": plain_label,
    "drvr_zip": repaired_zip,
    "crash_id": unpadded,
}


def _normalize_spelling(
    table: DataFrame, column: str, variants: DataFrame
) -> DataFrame:
    """Replace spelling variants in a label column with their most frequent spelling."""
    spelling_map = variants.filter(col("column_name") == column).select(
        col("spelling").alias(column), "usual_spelling"
    )
    joined = lookup_with_auto_broadcast(table, spelling_map, [column])
    return joined.withColumn(column, coalesce("usual_spelling", column)).select(
        table.columns
    )


def _latest_per_key(table: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest received row per key, breaking ties by greatest value in column order."""
    value_cols = sorted(
        (c for c in table.columns if c not in key), key=lambda c: c != "received_ts"
    )
    if not value_cols:
        return table.distinct()
    latest = table.groupBy(key).agg(F.max(struct(*value_cols)).alias("_latest"))
    return latest.select(*key, "_latest.*").select(table.columns)


def _without_repeats(table: DataFrame, key: list[str] | None) -> DataFrame:
    """Deduplicate by key, or by all columns but ``received_ts`` for rows with no complete key."""
    content_cols = [column for column in table.columns if column != "received_ts"]
    if not key:
        return _latest_per_key(table, content_cols)
    has_key = concat(*key).isNotNull()
    return union_by_name(
        _latest_per_key(table.filter(has_key), key),
        _latest_per_key(table.filter(~has_key), content_cols),
    )


def clean_table(name: str, table: DataFrame) -> DataFrame:
    """Normalize and deduplicate one source table, as described in :func:`clean_tables`.

    Sorting and shuffling wide rows dominates the cost, so rows with a unique key bypass both.
    Tables with no key and no ``received_ts`` are too narrow to benefit from this prefilter.
    """
    key = INTENDED_KEYS.get(name)
    cleaned_cols = {
        column: COLUMN_CLEANERS[column](column)
        for column in table.columns
        if column in COLUMN_CLEANERS
    }
    table = table.withColumns(cleaned_cols)
    if not key and "received_ts" not in table.columns:
        return _without_repeats(table, key)
    duplicate_filter = sieve_of_repeats(table, key or table.drop("received_ts").columns)
    candidates, unique = duplicate_filter.split(table)
    candidates = materialize(candidates)
    if label_cols := NORMALIZED_LABEL_COLUMNS.get(name):
        variants = checkpoint(spelling_variants(table.select(label_cols)))
        for column in label_cols:
            candidates, unique = (
                _normalize_spelling(df, column, variants) for df in (candidates, unique)
            )
    return union_by_name(unique, _without_repeats(candidates, key))


def clean_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write cleaned copies of the six tables and return their row counts before and after.

    Crash IDs are trimmed and report labels are normalized to their most frequent spelling.
    Insurance type, charges and damaged property are uppercased with whitespace collapsed, and ZIP
    codes are normalized to five digits. Duplicates are removed, keeping only the latest record
    for each vehicle and person. The ``output`` directory can itself be used as a source.
    """
    output = output or create_scratch_folder(spark, "cleaned")

    def clean_and_write(name: str) -> DataFrame:
        original = load_table(spark, source, name)
        written = overwrite_table(
            clean_table(name, original), f"{output}/{name}.parquet"
        )
        return written.agg(count("*").alias("rows_after")).select(
            lit(name).alias("table_name"),
            original.agg(count("*")).scalar().alias("rows_before"),
            "rows_after",
        )

    return union_by_name(*map_concurrently(spark, clean_and_write, TABLES))


def report_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the report's results on the raw and cleaned tables, side by side.

    A row found in only one report, or a large change in its amount, indicates dirty source data.
    """
    cleaned_dir = create_scratch_folder(spark, "cleaned")
    sources = {"delivered": source, "cleaned": cleaned_dir}

    def build_report(version: str) -> DataFrame:
        if version == "cleaned":
            clean_tables(spark, source, cleaned_dir)
        return crash_report(spark, sources[version]).withColumn("version", lit(version))

    results = map_concurrently(spark, build_report, sources)
    filters = {version: col("version") == version for version in sources}
    return (
        union_by_name(*results)
        .groupBy("analysis", "label", "second_label")
        .agg(
            *(
                F.max(is_version).alias(f"in_{version}")
                for version, is_version in filters.items()
            ),
            *(
                F.max(when(is_version, col("amount"))).alias(f"{version}_amount")
                for version, is_version in filters.items()
            ),
        )
    )
