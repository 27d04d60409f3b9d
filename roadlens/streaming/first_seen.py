"""Stateful operators that emit each key of a stream exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    exists,
    forall,
    lit,
    struct,
    when,
)


def emit_once_when_complete(
    df: DataFrame, keys: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Emit each key once, as soon as its rows have met all conditions. Requires update mode.

    This replaces ``dropDuplicates`` and stream-stream joins. Both would send every row of a hot
    key to one task, and a join would also buffer and pair them. Partial aggregation reduces the
    rows before the shuffle, and the state holds one row per key: the first and last batch that met
    each condition. A key is emitted when all are met and at least one was first met in this batch.
    """
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_ts = current_timestamp()
    match_spans = [
        struct(F.min(match_ts).alias("first"), F.max(match_ts).alias("last"))
        for match_ts in (when(condition, col("_batch")) for condition in conditions)
    ]
    all_met = forall("_spans", lambda span: span["first"].isNotNull())
    any_newly_met = exists(
        "_spans", lambda span: (span["first"] == batch_ts) & (span["last"] == batch_ts)
    )
    return (
        df.withColumn("_batch", batch_ts)
        .groupBy(*keys)
        .agg(array(*match_spans).alias("_spans"))
        .filter(all_met & any_newly_met)
        .select(*keys)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, however late its duplicates arrive. Requires update mode."""
    return emit_once_when_complete(df, df.columns, [lit(True)])
