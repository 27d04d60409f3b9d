"""Running counts with retractions: a late report can remove an entire crash from the counts.

The state store holds each crash's person counts by licence state, both cumulative and per batch.
Partial aggregation runs before the shuffle, so a hot crash key does not cause skew. Each
micro-batch emits only the crashes that it updates, and applies their deltas to the previous counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    current_timestamp,
    explode,
    inline,
    lit,
    raise_error,
    size,
    substr,
    when,
)

from roadlens.functions import conditions as row
from roadlens.operators.frames import union_by_name
from roadlens.sources.scratch import create_scratch_folder
from roadlens.sources.tables import Source
from roadlens.streaming.runner import TriggerConfig, read_table_stream, run_stream
from roadlens.streaming.totals import totals_versions

_STATE_COLUMN = "drvr_lic_state_id"
_COUNTS_SCHEMA = f"{_STATE_COLUMN} string, accident_count bigint"
# approx_top_k is exact up to this many distinct values. A crash whose number of licence states
# reaches this limit fails the batch.
_MAX_EXACT_STATES = 1_000_000


def _aggregate_crash_counts(persons: DataFrame) -> DataFrame:
    """Aggregate ``states`` and ``females`` per crash and ``batch``; a null batch is cumulative."""
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_key = explode(array(current_timestamp(), lit(None)))
    null_safe_state = coalesce(concat(lit("="), _STATE_COLUMN), lit(""))
    state_counts = call_function(
        "approx_top_k", null_safe_state, lit(_MAX_EXACT_STATES), lit(_MAX_EXACT_STATES)
    )
    return (
        persons.dropna(subset="crash_id")
        .withColumn("batch", batch_key)
        .groupBy("crash_id", "batch")
        .agg(state_counts.alias("states"), count_if(row.is_female()).alias("females"))
    )


def _compute_count_deltas(crash_counts: DataFrame) -> DataFrame:
    """Return deltas that add an eligible crash's new people, or retract it if any is female."""
    is_cumulative = col("batch").isNull()
    female_count = col("females")
    sign = when(is_cumulative, -1).otherwise(1)
    no_earlier_female = (
        F.sum(sign * female_count).over(Window.partitionBy("crash_id")) == 0
    )
    limit_error = raise_error(
        concat(lit("Too many licence states in the crash "), "crash_id")
    )
    state_counts = when(size("states") < _MAX_EXACT_STATES, col("states")).otherwise(
        limit_error
    )
    return (
        crash_counts.withColumn("counted", no_earlier_female)
        .filter(col("counted") & (~is_cumulative | (female_count > 0)))
        .select("batch", inline(state_counts))
        .select(
            when(col("item") != "", substr("item", lit(2))).alias(_STATE_COLUMN),
            (sign * col("count")).alias("accident_count"),
        )
    )


def stream_states_without_females(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain person counts per licence state for crashes involving no females (analysis 5).

    Use :func:`roadlens.streaming.totals.read_totals` to read the current counts. States whose
    count has dropped to zero are omitted.
    """
    output = output or create_scratch_folder(spark, "stream")
    snapshots = totals_versions(spark, output, _COUNTS_SCHEMA)

    def apply_batch(crash_counts: DataFrame, batch_id: int) -> None:
        updated_counts = (
            union_by_name(
                snapshots.read([batch_id - 1] if batch_id else []),
                _compute_count_deltas(crash_counts),
            )
            .groupBy(_STATE_COLUMN)
            .agg(F.sum("accident_count").alias("accident_count"))
            .filter(col("accident_count") > 0)
        )
        snapshots.write(updated_counts, batch_id)

    persons = read_table_stream(spark, source, "primary_person", pace)
    run_stream(
        _aggregate_crash_counts(persons),
        apply_batch,
        "update",
        output,
        pace,
        large_state=True,
    )
    return snapshots.read_last()
