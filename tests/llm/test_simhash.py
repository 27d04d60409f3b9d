"""Test SimHash fingerprints, threshold allocation and duplicate groups against brute force."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from roadlens.llm import pigeonhole
from roadlens.llm.hamming import link_fingerprints
from roadlens.llm.queries import near_duplicates
from roadlens.llm.simhash import drop_near_duplicates
from tests.llm.corpus import make_edge_case_documents, prose, table
from tests.tables import bag


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_hamming_distance(values: set, max_distance: int) -> list:
    pairs = itertools.combinations(values, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_connected_components(nodes: set, edges: list) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return groups


def make_clustered_fingerprints() -> set[int]:
    """Generate chains with steps near the Hamming threshold and a cluster varying in only ten bits."""
    rng, values = random.Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64) - 2**63
        for _ in range(10):
            value ^= pigeonhole.mask_of(rng.sample(range(64), rng.randint(1, 6)))
            values.add(value)
    return values | {rng.getrandbits(10) << 20 for _ in range(300)}


@pytest.mark.parametrize(
    ("distance", "widths"),
    [(3, None), (5, None), (3, [21, 21, 22]), (3, [32, 32]), (0, None)],
)
def test_connected_components_match_all_pairs_reference(
    spark, monkeypatch, distance, widths
):
    if widths:
        monkeypatch.setattr(pigeonhole, "partition_widths", lambda *_: widths)
    values = make_clustered_fingerprints()
    fingerprints = table(spark, [(value,) for value in values], "fingerprint bigint")
    edges = link_fingerprints(fingerprints, distance, tile_rows=40).collect()
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, find_pairs_within_hamming_distance(values, distance)
    )
    assert len(edges) < 3 * len(values)


def test_radius_allocation_minimizes_cost_of_exact_search():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    allocations = [
        alloc for alloc in itertools.product(range(5), repeat=3) if sum(alloc) == 4
    ]
    for i, radii in enumerate(zip(*pigeonhole.allocate_radii(list(costs)))):
        assert radii == min(
            allocations, key=lambda alloc: costs[range(3), alloc, i].sum()
        )


def test_candidate_counts_are_exact_for_single_slice_partitions(spark):
    values = np.array(list(make_clustered_fingerprints()))
    fingerprints = table(spark, [(value,) for value in values], "fingerprint bigint")
    partitions = pigeonhole.plan_partitions(
        fingerprints.select("fingerprint"), len(values), 3
    )
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    for partition in partitions:
        differing_bits = np.bitwise_xor.outer(values, values) & pigeonhole.mask_of(
            partition.bits
        )
        distances = np.bitwise_count(differing_bits.view(np.uint64))
        candidate_counts = partition.costs(values, len(values)) - partition.costs(
            values, 0
        )
        assert np.allclose(
            candidate_counts, [(distances < radius).sum(axis=0) for radius in range(5)]
        )


def test_correlated_bits_share_a_partition_and_width_grows_with_corpus_size():
    bit_labels = np.arange(64) % 4
    groups = pigeonhole.group_correlated_bits(
        -1.0 * np.equal.outer(bit_labels, bit_labels), [16] * 4
    )
    assert [set(bit_labels[group]) for group in groups] == [{0}, {1}, {2}, {3}]
    assert [len(pigeonhole.partition_widths(10**n, 3)) for n in (5, 8, 11)] == [4, 3, 2]


@pytest.mark.parametrize("count", [0, 999])
def test_groups_and_deduplicated_rows_match_brute_force(spark, count):
    rows = [(n, f"{prose(n % 5, 400)} {prose(n, n % 7)}") for n in range(60)]
    rows += [(70, "One\tTWO"), (71, "one two"), (72, "É"), (73, "é"), (None, "one two")]
    rows = (rows + make_edge_case_documents())[:count]
    docs = table(spark, rows)
    hashed = [(row[0], fingerprint(row[1])) for row in rows]
    values = {value for _, value in hashed}
    groups = reference_connected_components(
        values, find_pairs_within_hamming_distance(values, 3)
    )
    min_doc_ids = {
        group: min(
            (n for n, value in hashed if value in group and n is not None), default=None
        )
        for group in groups.values()
    }
    assert bag(near_duplicates(spark, {"documents": docs})) == bag(
        (n, f"{value:016x}", min_doc_ids[groups[value]]) for n, value in hashed
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert bag(
        (groups[fingerprint(row.text)], row.doc_id) for row in deduplicated
    ) == bag(min_doc_ids.items())
    assert bag(deduplicated) <= bag(docs)
