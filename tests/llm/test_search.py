"""Test top-k search against a brute-force reference."""

import math
import random

import pytest

from roadlens.llm.queries import nearest_embeddings
from roadlens.llm.search import top_k_inner_products
from tests.llm.corpus import table
from tests.tables import bag, fetch_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: list, candidates: list, k: int) -> list:
    hits = []
    for query_id, query in queries:
        others = [row for row in candidates if row[0] != query_id]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in others
        )[:k]
        hits += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_k, start=1)
        ]
    return hits


def brute_force_nearest_neighbors(rows: list) -> list:
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return brute_force_top_k(
        [row for row in quantized if row[0] % 100 == 0], quantized, 10
    )


def test_sample_neighbors_match_brute_force(spark, sample):
    expected = brute_force_nearest_neighbors(
        fetch_rows(sample, "SELECT vec_id, embedding FROM embeddings")
    )
    assert bag(nearest_embeddings(spark, sample)) == bag(expected)


def test_ranks_sparse_vectors_with_ties_across_blocks_and_shards(spark):
    rng = random.Random(1)
    rows = [(n, rng.choices([0, 0, 0, 1, -2], k=rng.randint(0, 9))) for n in range(150)]
    rows += [(n, [1, 1]) for n in range(150, 230)]
    queries = table(spark, rows[::5], VECTORS_SCHEMA)
    candidates = table(spark, rows, VECTORS_SCHEMA)
    result = top_k_inner_products(queries, candidates, k=4, block_values=150)
    assert bag(result) == bag(brute_force_top_k(rows[::5], rows, 4))


@pytest.mark.parametrize("count", [0, 1, 99])
def test_handles_edge_case_vectors(spark, count):
    rows = [
        (0, [0.5, -0.0001]),
        (-100, []),
        (1, [1.0]),
        (1, [1.0]),
        (2, [0.25, 2.0, 4.0]),
    ]
    rows += [
        (100, None),
        (200, [None, 1.0]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    rows = (rows + [(300, [1.0, 1.0])] * 2)[:count]
    source = {"embeddings": table(spark, rows, "vec_id bigint, embedding array<float>")}
    assert bag(nearest_embeddings(spark, source)) == bag(
        brute_force_nearest_neighbors(rows)
    )


def test_inner_products_saturate_on_int64_overflow(spark):
    rows = [(0, [2**40, 2**40]), (1, [2**40, 1 - 2**40]), (2, [2**40]), (3, [-(2**40)])]
    result = top_k_inner_products(
        table(spark, rows[:1], VECTORS_SCHEMA), table(spark, rows, VECTORS_SCHEMA), 3
    )
    assert bag(result) == bag(
        [(0, 1, 2, 2**63 - 1), (0, 2, 1, 2**40), (0, 3, 3, -(2**63))]
    )
