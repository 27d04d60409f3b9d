"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled into a stream and split into blocks with a fixed word count.
The mixture is a sequence of slots, one per block. Slot ``n`` maps to the point ``n / golden ratio``
modulo 1 and is assigned to the source whose cumulative target interval contains that point. The
points are evenly distributed, so any contiguous range of slots, such as a training batch, closely
matches the target proportions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from roadlens.llm.rows import (
    repeat_rows,
    row_key,
    running_total,
    hash_position,
    join_documents,
)
from roadlens.llm.texts import word_count
from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import (
    LOOKUP_ROWS_PER_SALT,
    find_hot_keys,
    lookup_with_auto_broadcast,
)
from roadlens.operators.ranking import add_global_row_number
from roadlens.sources.scratch import materialize

# Bin size used to turn the range join between points and sources into an equi-join.
_RUN_POINTS = 256


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. Words are referenced by position, so no text has been shuffled yet.

    ``documents`` has a unique ``row`` ID per input row with its ``doc_id``, ``source`` and
    ``size``, plus that source's ``source_size`` and ``target``. ``segments`` maps ``length`` words
    from ``start`` of a ``row``, in a given ``epoch``, to ``offset`` in the block at ``slot``.
    """

    documents: DataFrame
    segments: DataFrame


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by name with nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight = get(lit(list(map(float, cycle))), (col("number") - 1) % len(cycle))
    return sources.select("source", weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= size * max_epochs)
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, size * max_epochs)
            )
        remaining = total_size * budget_ratio - (capped_size or 0) * max_epochs
        words_per_weight = max(words_per_weight, remaining / uncapped_weight)
        prev_capped_count = capped_count


def golden_stride(num_slots: int) -> int:
    """Return the coprime stride near ``num_slots / golden ratio`` that spreads points most evenly.

    The stride visits each lattice point once, so every source gets exactly its number of blocks.
    Smaller partial quotients of ``stride / num_slots`` give lower discrepancy.
    """

    def sum_partial_quotients(stride: int) -> float:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    nearest = round(num_slots * (math.sqrt(5) - 1) / 2)
    return min(
        range(max(num_slots // 2, nearest - 100, 1), nearest + 100),
        key=sum_partial_quotients,
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a source ``stream`` and a ``block`` index within that stream."""
    num_blocks = expr(f"(quota + {block_words - 1}) DIV {block_words}").alias("blocks")
    allocations = sources.filter("quota > 0").select("stream", num_blocks)
    num_slots = allocations.agg(F.sum("blocks")).first()[0] or 1
    sort_key = hash_position("stream")
    allocations = running_total(
        allocations, "first", col("blocks"), [], sort_key, ["stream"]
    )
    bins = expr(
        f"sequence(first DIV {_RUN_POINTS}, (first + blocks - 1) DIV {_RUN_POINTS})"
    )
    point = (
        col("id").cast("decimal(19,0)") * golden_stride(num_slots) % num_slots
    ).cast("bigint")
    assigned_slots = (
        sources.sparkSession.range(num_slots)
        .select(col("id").alias("slot"), point.alias("point"))
        .withColumn("run", expr(f"point DIV {_RUN_POINTS}"))
        .join(allocations.withColumn("run", explode(bins)).hint("merge"), "run")
        .filter("point >= first AND point < first + blocks")
    )
    assigned_slots = materialize(assigned_slots.select("slot", "stream"))
    return running_total(
        assigned_slots, "block", lit(1), ["stream"], col("slot") / num_slots
    )


def _build_segments(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's stream, reshuffled every epoch, into blocks up to its quota."""
    epochs = explode(expr("sequence(0, (quota - 1) DIV source_size)")).alias("epoch")
    epoch_docs = (
        documents.filter("size > 0 AND quota > 0")
        .select("*", epochs)
        .drop("source", "target")
    )
    sort_key = hash_position(lit(seed), "epoch", "row_key", "copy")
    with_offsets = running_total(
        epoch_docs, "before", col("size"), ["stream", "epoch"], sort_key, ["row"]
    )
    block_ids = expr(f"sequence(begin DIV {block_words}, (end - 1) DIV {block_words})")
    return (
        with_offsets.withColumn("begin", expr("epoch * source_size + before"))
        .filter("begin < quota")
        .withColumn("end", expr("least(begin + size, quota)"))
        .withColumn("block", explode(block_ids))
        .withColumn("edge", col("block") * block_words)
        .selectExpr(
            *("stream", "block", "row", "doc_id", "epoch"),
            "greatest(edge - begin, 0) AS start",
            f"least(end, edge + {block_words}) - greatest(begin, edge) AS length",
            "greatest(begin - edge, 0) AS offset",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2_048,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget_ratio`` times the total word count, split by source ``weight``.

    Each ``source`` is capped at ``max_epochs`` times its word count. Targets are met to the
    nearest word, so a source's last document may be truncated and its last block partial. A
    document repeats only after all others in its source have been sampled. The result is
    deterministic for the same rows and ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. Null or empty texts have size 0 and no segments;
    long texts span multiple blocks. Duplicate rows and rows without ``doc_id`` count as separate
    documents. Duplicates are numbered and shuffled independently, so they do not cluster in one
    part of the mixture or skew a single task.
    """
    # Wrap the source in an array to get a null-safe join key.
    stream = array("source").alias("stream")
    doc_sizes = docs.select(
        row_key("text", "source").alias("row_key"),
        "source",
        word_count("text").alias("size"),
    )
    numbered_docs = repeat_rows(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies"))
    )
    row_id = monotonically_increasing_id().alias("row")
    documents = materialize(numbered_docs.select(row_id, "row_key.doc_id", "*", stream))
    weight = greatest(F.sum("weight"), lit(0.0)).alias("weight")
    sources = (
        union_by_name(
            documents.select("stream", "size"), weights.select(stream, "weight")
        )
        .groupBy("stream")
        .agg(F.sum("size").alias("source_size"), weight)
        .dropna(subset="source_size")
    )
    sources = _allocate_budget(materialize(sources), budget_ratio, float(max_epochs))
    sources = sources.withColumn("quota", F.round("target").cast("bigint")).drop(
        "weight"
    )
    documents = lookup_with_auto_broadcast(documents, sources, ["stream"], "inner")
    segments = _build_segments(documents, block_words, seed)
    segments = segments.join(
        _schedule_blocks(sources, block_words), ["stream", "block"]
    )
    return Mixture(documents.drop("stream", "quota"), segments.drop("stream", "block"))


def count_sampled_words(mixture: Mixture) -> DataFrame:
    """Return ``mixture.documents`` with ``taken``, the words sampled from each across all epochs."""
    sampled_counts = mixture.segments.groupBy("row").agg(F.sum("length").alias("taken"))
    return mixture.documents.join(sampled_counts, "row", "left").fillna(0, "taken")


def mixed_documents(
    docs: DataFrame, mixture: Mixture, piece_rows: int = LOOKUP_ROWS_PER_SALT
) -> DataFrame:
    """Return each row of ``docs``, unmodified, once per time the mixture samples it.

    A source's last document is included if at least half of it is sampled. Rows with the same
    ``doc_id``, ``text`` and ``source`` share one representative row. If there are more than
    ``piece_rows`` such duplicates, the copies are generated across multiple tasks.
    """
    num_copies = F.sum(F.round(col("taken") / col("size")).cast("bigint")).alias(
        "copies"
    )
    copy_counts = (
        count_sampled_words(mixture)
        .filter("taken > 0")
        .groupBy("row_key")
        .agg(num_copies)
    )
    sampled_docs = join_documents(copy_counts, docs, row_key("text", "source"))
    hot_key_splits = find_hot_keys(mixture.documents, ["row_key"], piece_rows).pieces
    return repeat_rows(sampled_docs, piece_rows if hot_key_splits else None).select(
        "row.*"
    )
