"""Link 64-bit fingerprints by exact Hamming distance without enumerating all pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    when,
)

from roadlens.llm.pigeonhole import (
    BITS,
    Partition,
    allocate_radii,
    mask_of,
    plan_partitions,
)
from roadlens.operators.frames import local_table
from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.sources.scratch import materialize

TILE_ROWS = 1_024
_BATCH_ROWS = 2**19
_BUCKET_KEY = ["part", "key"]
_ENTRY_SCHEMA = "part bigint, key bigint, fingerprint bigint, probe boolean"
_EDGE_SCHEMA = "a bigint, b bigint"


def _build_bucket_entries(
    fingerprints: DataFrame, partitions: list[Partition], row_count: int
) -> DataFrame:
    """Emit a member entry per fingerprint and bit partition, and an entry per bucket it probes."""

    def build_batch(
        part: int, values: np.ndarray, flips: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        keys = np.bitwise_xor.outer(
            values & mask_of(partitions[part].bits), flips
        ).ravel()
        part_ids = np.full(len(keys), part)
        probe_flags = np.full(len(keys), is_probe)
        columns = [part_ids, keys, values.repeat(len(flips)), probe_flags]
        return pa.record_batch(columns, [*_BUCKET_KEY, "fingerprint", "probe"])

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            radii = allocate_radii(
                [partition.costs(values, row_count) for partition in partitions]
            )
            for part, partition in enumerate(partitions):
                yield build_batch(part, values, partition.flips(1), False)
                for radius in set(radii[part].tolist()) - {0}:
                    probes = values[radii[part] == radius]
                    flips = partition.flips(radius)
                    num_chunks = len(probes) * len(flips) // _BATCH_ROWS + 1
                    for chunk in np.array_split(probes, num_chunks):
                        yield build_batch(part, chunk, flips, True)

    return fingerprints.mapInArrow(generate_entries, _ENTRY_SCHEMA)


def _build_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Collect ``probes`` and ``members`` per bucket, splitting skewed buckets into a tile grid."""
    is_probe = col("probe")
    skewed_buckets = (
        entries.groupBy(_BUCKET_KEY)
        .agg(
            ceil(count_if(is_probe) / tile_rows).alias("across"),
            ceil(count_if(~is_probe) / tile_rows).alias("down"),
        )
        .filter("across > 1 OR down > 1")
    )
    with_grid_size = lookup_with_auto_broadcast(
        entries, materialize(skewed_buckets), _BUCKET_KEY
    ).fillna(1, ["across", "down"])
    return (
        with_grid_size.filter("across > 0 AND down > 0")
        .withColumn("own", expr("pmod(xxhash64(fingerprint), if(probe, across, down))"))
        .withColumn("other", expr("explode(sequence(0, if(probe, down, across) - 1))"))
        .groupBy(
            *_BUCKET_KEY, expr("if(probe, own * down + other, other * down + own)")
        )
        .agg(
            collect_list(when(is_probe, col("fingerprint"))).alias("probes"),
            collect_list(when(~is_probe, col("fingerprint"))).alias("members"),
        )
        .filter(array_min("probes") < array_max("members"))
        .select("probes", "members")
    )


def _spanning_edges(pairs: list[np.ndarray]) -> pa.RecordBatch:
    """Reduce pairs to at most one edge per fingerprint, preserving connected components."""
    nodes, edges = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    is_child = nodes != nodes[root]
    return pa.record_batch({"a": nodes[root][is_child], "b": nodes[is_child]})


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` that transitively link fingerprints within ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Every
    candidate pair is verified, in tiles of about ``tile_rows`` per side. Matches are reduced to
    spanning edges within each task, which preserves the connected components exactly.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    fingerprints = fingerprints.select("fingerprint")
    row_count = fingerprints.count()
    if not row_count:
        return local_table(fingerprints.sparkSession, [], _EDGE_SCHEMA)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs, pair_count = [], 0
        for batch in batches:
            for probes, members in zip(
                _to_numpy_arrays(batch["probes"]), _to_numpy_arrays(batch["members"])
            ):
                distances = np.bitwise_count(
                    np.bitwise_xor.outer(probes, members).view(np.uint64)
                )
                probe_idx, member_idx = np.nonzero(
                    (distances <= max_distance) & np.less.outer(probes, members)
                )
                if len(member_idx):
                    pairs.append(np.array([probes[probe_idx], members[member_idx]]))
                    pair_count += len(member_idx)
                if pair_count >= _BATCH_ROWS:
                    yield _spanning_edges(pairs)
                    pairs, pair_count = [], 0
        if pairs:
            yield _spanning_edges(pairs)

    entries = _build_bucket_entries(
        fingerprints, plan_partitions(fingerprints, row_count, max_distance), row_count
    )
    return _build_tiles(materialize(entries), tile_rows).mapInArrow(
        verify_candidates, _EDGE_SCHEMA
    )
