"""Shared file source, trigger configuration and checkpoint recovery for streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.schemas import schema_of
from roadlens.sources.tables import Source, resolve_table, require_tables

# State with one entry per crash or charge outgrows the heap, so RocksDB keeps it on disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Queries started from different threads must not see each other's temporary settings.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes all available files, ``bytes_per_batch`` at a time, and then stops,
    which suits scheduled runs. ``files_per_batch`` limits batches by file count instead. With an
    ``interval`` such as ``"5 minutes"``, the job polls for new files until its query is stopped.
    """

    bytes_per_batch: int = 2**40
    files_per_batch: int | None = None
    interval: str | None = None


def read_table_stream(
    spark: SparkSession, source: Source, table: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a source table's files as a stream, using its declared schema.

    Parquet files must store their time columns as timestamps. CSV files must have the declared
    columns in the declared order; any other header is an error.
    """
    require_tables(spark, source, [table])
    path = resolve_table(source, table)
    if not isinstance(path, str):
        raise TypeError(
            f"A stream needs the path of the table {table!r}, not a DataFrame"
        )
    reader = spark.readStream.schema(schema_of(table))
    # By default Spark ignores files over a week older than the newest, such as ones copied in late.
    reader = reader.option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", trigger.bytes_per_batch)
    # Spark can stream a single file only if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{separator}{{{name}}}"
    if isinstance(source, Mapping):
        return reader.csv(pattern, header=True, multiLine=True, enforceSchema=False)
    return reader.parquet(pattern)


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session while a query starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    mode: str,
    output: str,
    trigger: TriggerConfig,
    large_state: bool = False,
) -> None:
    """Run a streaming query until it terminates, checkpointing to ``output/checkpoint``.

    On restart Spark replays the unfinished batch with the same ID and files, so ``write_batch``
    must be idempotent and overwrite the output of any earlier attempt.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(write_batch)
    if trigger.interval:
        writer = writer.trigger(processingTime=trigger.interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK, _temporary_session_defaults(
        df.sparkSession, _ROCKSDB_STATE_CONFIG if large_state else {}
    ):
        query = writer.start(checkpointLocation=f"{output}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
