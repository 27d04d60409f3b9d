"""Exact top-k inner product search using term-at-a-time scoring.

Queries are partitioned into blocks and candidates into shards. Each task builds an inverted index
for one shard and scores one block against it, which bounds memory use and limits the output to
``k`` rows per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    isnan,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from roadlens.sources.scratch import materialize

_LONG = np.iinfo(np.int64)
_HIT_COLUMNS = ["query_row", "query_id", "vec_id", "score"]


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == float("inf"))
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _nonzero_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, term and weight of every non-zero component, in row-major order."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    weights = vectors.flatten().to_numpy()
    nonzero = np.flatnonzero(weights)
    rows = np.repeat(np.arange(len(table)), lengths)[nonzero]
    return rows, nonzero - (np.cumsum(lengths) - lengths)[rows], weights[nonzero]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int
) -> Iterator[tuple[int, ...]]:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    rows, terms, weights = _nonzero_entries(shard)
    query_rows, query_terms, query_weights = _nonzero_entries(queries)
    max_weight = np.abs(weights.astype(float)).max(initial=0)
    if (
        max_weight
        * np.bincount(query_rows, np.abs(query_weights.astype(float)), 1).max()
        >= 2**62
    ):
        weights = weights.astype(object)

    order = np.argsort(terms, kind="stable")
    vocab, offsets = np.unique(terms[order], return_index=True)
    term_indices = np.split(order, offsets[1:])
    postings = {
        term: (rows[idx], weights[idx])
        for term, idx in zip(vocab.tolist(), term_indices)
    }

    bounds = np.searchsorted(query_rows, np.arange(len(queries) + 1))
    for query, start, end in zip(
        queries.drop_columns("vector").to_pylist(), bounds, bounds[1:]
    ):
        scores = np.zeros(len(ids), weights.dtype)
        for term, weight in zip(
            query_terms[start:end].tolist(), query_weights[start:end].tolist()
        ):
            if term in postings:
                posting_rows, posting_weights = postings[term]
                np.add.at(scores, posting_rows, posting_weights * weight)
        not_self = ids != query["vec_id"]
        scores = np.clip(scores[not_self], _LONG.min, _LONG.max).astype(np.int64)
        top_indices = _top_k_indices(scores, k)
        for vec_id, score in zip(
            ids[not_self][top_indices].tolist(), scores[top_indices].tolist()
        ):
            yield query["query_row"], query["vec_id"], vec_id, score


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = 2**20,
) -> DataFrame:
    """Return the top ``k`` candidates for each query.

    Both inputs have ``vec_id`` and an integer ``vector``, where each index is a term and zeros are
    skipped during scoring. A block or shard holds about ``block_values`` components. The output
    columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Candidates with the query's own id are excluded, and ties are broken by smallest id. Rows with a
    null id, vector or component are dropped. Shorter or empty vectors are treated as zero-padded.
    Duplicate rows count as separate queries or candidates. Scores that overflow 64 bits are
    computed exactly and then clipped to the int64 range.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        typed = df.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
        return typed.filter(col("vec_id").isNotNull() & ~exists("vector", isnull))

    def estimate_bucket_count(df: DataFrame) -> int:
        return (df.agg(F.sum(size("vector") + k)).first()[0] or 0) // block_values + 1

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = list(_search_shard(block, shard, k)) if len(block) and len(shard) else []
        return pa.table(
            list(np.array(hits, np.int64).reshape(-1, len(_HIT_COLUMNS)).T),
            _HIT_COLUMNS,
        )

    queries = materialize(
        filter_valid(queries).withColumn("query_row", monotonically_increasing_id())
    )
    candidates = filter_valid(candidates)
    spark = queries.sparkSession
    num_blocks = estimate_bucket_count(queries)
    num_shards = max(
        estimate_bucket_count(candidates),
        spark.sparkContext.defaultParallelism // num_blocks,
    )

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucket_id = pmod(xxhash64("vec_id", "vector"), lit(num_buckets)).cast("int")
        replica_id = explode(sequence(lit(0), lit(num_replicas - 1)))
        # Block-shard pairs are CPU-heavy for their size, so Spark must not coalesce small partitions.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        replicated = df.withColumn(bucket_col, bucket_id).withColumn(
            replica_col, replica_id
        )
        return replicated.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    hits = (
        replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            replicate_and_group(candidates, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS))
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
