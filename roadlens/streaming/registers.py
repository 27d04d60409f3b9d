"""Streaming jobs that incrementally maintain tables with one row per charge or crash.

Each job writes only a batch's new or changed rows to ``output/table/batch=<number>``, resumes
from ``output/checkpoint`` and returns the table when the stream stops. There is no watermark, so
late data is never dropped and the state store keeps one small entry per key indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roadlens.functions import conditions as row
from roadlens.functions.numbers import damage_level
from roadlens.operators.counting import keys_where
from roadlens.operators.frames import union_by_name
from roadlens.sources.batch_table import BatchTable
from roadlens.sources.schemas import CHARGE_FIELDS
from roadlens.sources.scratch import materialize, create_scratch_folder
from roadlens.sources.tables import Source, load_table
from roadlens.streaming.first_seen import emit_once_when_complete, deduplicate_stream
from roadlens.streaming.runner import TriggerConfig, read_table_stream, run_stream


def _write_changelog(
    changes: DataFrame, output: str | None, pace: TriggerConfig
) -> DataFrame:
    """Write the rows emitted by each micro-batch and return the full changelog."""
    spark = changes.sparkSession
    output = output or create_scratch_folder(spark, "stream")
    table = BatchTable(spark, f"{output}/table", changes.schema.toDDL())
    run_stream(changes, table.write, "update", output, pace, large_state=True)
    return table.read()


def stream_distinct_charges(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each distinct charge once, dropping duplicates however late they arrive."""
    charges = read_table_stream(spark, source, "charges", pace).select(CHARGE_FIELDS)
    return _write_changelog(deduplicate_stream(charges), output, pace)


def stream_licensed_hit_and_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each crash once it has both a hit-and-run unit and a licensed person (analysis 4)."""
    units = read_table_stream(spark, source, "unit", pace).filter(row.hit_and_run())
    persons = read_table_stream(spark, source, "primary_person", pace).filter(
        row.has_valid_licence()
    )
    reports = union_by_name(
        units.select("crash_id", lit(True).alias("fled")),
        persons.select("crash_id", lit(True).alias("licensed")),
    ).dropna(subset="crash_id")
    crashes = emit_once_when_complete(
        reports, ["crash_id"], [col("fled"), col("licensed")]
    )
    return _write_changelog(crashes, output, pace)


def read_insured_severe_crashes(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest row per crash written to ``output`` by :func:`stream_insured_severe_crashes`.

    Neither metric ever decreases, so its maximum over a crash's changelog is its latest value.
    """
    table = BatchTable(
        spark, f"{output}/table", "crash_id string, unit_rows bigint, max_level int"
    )
    latest_metrics = [
        F.max(metric).alias(metric) for metric in ("unit_rows", "max_level")
    ]
    return table.read().groupBy("crash_id").agg(*latest_metrics)


def stream_insured_severe_crashes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the qualifying row count and maximum damage level of each crash in analysis 9.

    Vehicle rows are aggregated per crash before joining the static damages table, so the join sees
    one row per crash. Each micro-batch writes only the crashes that it upserts.
    """
    output = output or create_scratch_folder(spark, "stream")
    no_damage_crash_ids = keys_where(
        load_table(spark, source, "damages"), row.nothing_damaged(), "crash_id"
    )
    crashes = (
        read_table_stream(spark, source, "unit", pace)
        .filter(col("crash_id").isNotNull() & row.is_insured() & row.severely_damaged())
        .groupBy("crash_id")
        .agg(count("*").alias("unit_rows"), F.max(damage_level()).alias("max_level"))
        .join(materialize(no_damage_crash_ids), "crash_id")
    )
    _write_changelog(crashes, output, pace)
    return read_insured_severe_crashes(spark, output)
