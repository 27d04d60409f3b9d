"""Pack document pieces into as few fixed-size training sequences as possible."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from roadlens.llm.packing_plan import Pattern, plan_sequences
from roadlens.llm.rows import running_total, hash_position
from roadlens.operators.frames import local_table
from roadlens.sources.scratch import materialize

_RUN_SCHEMA = (
    "run_length bigint, first_rank bigint, end_rank bigint, copies bigint,"
    " first_sequence bigint, first_offset bigint"
)


def _iter_runs(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length in each pattern, with its position."""
    next_rank: Counter = Counter()
    sequence_id = 0
    for contents, count in patterns:
        offset = 0
        for length, copies in contents:
            yield length, next_rank[length], next_rank[
                length
            ] + count * copies, copies, sequence_id, offset
            next_rank[length] += count * copies
            offset += length * copies
        sequence_id += count


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have a ``length`` from 1 to ``capacity``, as produced by
    :func:`.tokens.token_pieces`; any other length raises ``ValueError``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Pieces of equal length are
    ordered by row hash for determinism, and duplicate rows each get their own position.

    Only the length histogram is collected to the driver. The resulting plan, whose size is bounded
    by the capacity, is broadcast and joined to each piece on its length and rank within that length.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(pieces.select("length", struct("*").alias("piece")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    runs = local_table(
        pieces.sparkSession,
        list(_iter_runs(plan_sequences(histogram, capacity))),
        _RUN_SCHEMA,
    )

    ranked = running_total(
        materialized, "rank", lit(1), ["length"], hash_position("piece"), ["piece"]
    )
    in_run = expr("length = run_length AND rank >= first_rank AND rank < end_rank")
    return ranked.join(broadcast(runs), in_run).select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) DIV copies").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries for attention masking during training.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
