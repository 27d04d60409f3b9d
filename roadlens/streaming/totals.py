"""Streaming aggregations that maintain running totals over incoming reports.

Each job resumes from ``output/checkpoint`` and returns its totals when the stream stops. There is
no watermark, since late reports must always be counted. Every batch writes a new snapshot of the
small totals table to ``output/versions``, so :func:`read_totals` always reads a complete one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from roadlens.functions import conditions as row
from roadlens.functions.numbers import casualties
from roadlens.functions.times import report_delay
from roadlens.sources.batch_table import BatchTable
from roadlens.sources.scratch import create_scratch_folder
from roadlens.sources.tables import Source
from roadlens.streaming.runner import TriggerConfig, read_table_stream, run_stream


def totals_versions(
    spark: SparkSession, output: str, schema: str | None = None
) -> BatchTable:
    """Return the table of totals snapshots under ``output``, one per micro-batch."""
    return BatchTable(spark, f"{output}/versions", schema)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot under ``output``. It stays readable while newer ones are written."""
    return totals_versions(spark, output).read_last()


def _write_totals_snapshots(
    totals: DataFrame, output: str | None, pace: TriggerConfig
) -> DataFrame:
    """Write a full snapshot per micro-batch, which suits totals with one row per make or date."""
    spark = totals.sparkSession
    output = output or create_scratch_folder(spark, "stream")
    snapshots = totals_versions(spark, output, totals.schema.toDDL())
    run_stream(totals, snapshots.write, "complete", output, pace)
    return snapshots.read_last()


def stream_make_casualties(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain vehicle row and casualty counts per make, including duplicates and corrections."""
    totals = (
        read_table_stream(spark, source, "unit", pace)
        .filter(row.has_make())
        .groupBy("veh_make_id")
        .agg(count("*").alias("unit_count"), F.sum(casualties()).alias("casualties"))
    )
    return _write_totals_snapshots(totals, output, pace)


def stream_daily_deaths(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    late_after_days: int = 30,
) -> DataFrame:
    """Maintain person and death counts per crash date, counting late reports separately."""
    is_late = (report_delay() > make_dt_interval(lit(late_after_days))).eqNullSafe(True)
    totals = (
        read_table_stream(spark, source, "primary_person", pace)
        .dropna(subset="crash_ts")
        .withColumns({"late": is_late, "killed": row.was_killed()})
        .groupBy(col("crash_ts").cast("date").alias("crash_date"))
        .agg(
            count_if(~col("late")).alias("person_count"),
            count_if(~col("late") & col("killed")).alias("killed_count"),
            count_if("late").alias("late_count"),
            count_if(col("late") & col("killed")).alias("late_killed_count"),
        )
    )
    return _write_totals_snapshots(totals, output, pace)
