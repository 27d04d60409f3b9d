"""Test source mixing against hand-computed targets and check that sources interleave evenly."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from roadlens.llm.mixing import (
    golden_stride,
    mix_sources,
    mixed_documents,
    count_sampled_words,
)
from roadlens.llm.queries import source_mixture
from tests.llm.corpus import make_edge_case_documents, table
from tests.tables import bag

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(doc_counts: dict, words: int = 10) -> list[tuple]:
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [(n, "word " * words, None, source) for n, source in enumerate(sources)]


def test_targets_match_hand_computed_values(spark):
    # A 1,500-word budget is split by weights 3, 1, 2, 3. Z is capped at 20, which pushes b over its
    # cap of 400, so the other two sources split the remaining 1,080 in a 1:3 ratio.
    rows = make_corpus({"Z": 1, "a": 30, "b": 20, None: 49})
    result = source_mixture(spark, {"documents": table(spark, rows)}).collect()
    for source, target in {"Z": 20, "a": 270, "b": 400, None: 810}.items():
        group = [row for row in result if row.source == source]
        assert [row[2:4] for row in group] == [
            pytest.approx((10 * len(group), target))
        ] * len(group)
        assert sum(row.taken for row in group) == target
        assert max(row.taken for row in group) - min(row.taken for row in group) <= 10


def test_handles_edge_case_rows_regardless_of_partitioning(spark, setting):
    docs = table(spark, make_edge_case_documents())
    result = source_mixture(spark, {"documents": docs}).collect()
    sizes = [
        (n, len((text or "").encode().split()))
        for n, text, *_ in make_edge_case_documents()
    ]
    assert bag(row[:2] for row in result) == bag(sizes)
    assert all(0 <= row.taken <= 2 * row.size for row in result)
    for source, target in {row.source: row.target for row in result}.items():
        assert (
            abs(sum(row.taken for row in result if row.source == source) - target)
            <= 0.5
        )
    setting("spark.sql.shuffle.partitions", 3)
    assert bag(source_mixture(spark, {"documents": docs.repartition(4)})) == bag(result)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_with_no_words(spark, rows):
    result = source_mixture(spark, {"documents": table(spark, rows)})
    assert bag(result) == bag((n, 0, 0, 0.0, 0, None) for n, _ in rows)


def test_golden_stride_visits_every_slot():
    for num_slots in [*range(1, 60), 1000, 2310]:
        stride = golden_stride(num_slots)
        assert {slot * stride % num_slots for slot in range(num_slots)} == set(
            range(num_slots)
        )


def test_blocks_have_equal_size_and_every_prefix_matches_target_mix(spark):
    rows = make_corpus({"a": 300, "b": 300, "c": 300, "unweighted": 100}, words=7)
    docs = table(spark, rows)
    weights = table(spark, [("a", 6.0), ("b", 3.0), ("c", 1.0)], WEIGHTS_SCHEMA)
    mixture = mix_sources(docs, weights, max_epochs=2, block_words=10)
    slot_sizes = Counter()
    slot_sources = {}
    word_positions = defaultdict(list)
    for segment in sorted(mixture.segments.collect(), key=lambda s: (s.slot, s.offset)):
        assert segment.offset == slot_sizes[segment.slot]
        slot_sizes[segment.slot] += segment.length
        assert (
            slot_sources.setdefault(segment.slot, rows[segment.doc_id][3])
            == rows[segment.doc_id][3]
        )
        word_positions[segment.row, segment.epoch] += range(
            segment.start, segment.start + segment.length
        )
    assert slot_sizes == dict.fromkeys(range(700), 10)
    assert all(positions == list(range(7)) for positions in word_positions.values())
    slot_counts = Counter()
    for slot in range(700):
        slot_counts[slot_sources[slot]] += 1
        assert all(
            abs(slot_counts[s] - p * (slot + 1)) < 3
            for s, p in zip("abc", (0.6, 0.3, 0.1))
        )

    repeat_counts = {
        row.doc_id: row.taken // 7 for row in count_sampled_words(mixture).collect()
    }
    expected = [row for row in docs.collect() for _ in range(repeat_counts[row.doc_id])]
    assert bag(mixed_documents(docs, mixture)) == bag(expected)


def test_duplicate_rows_are_spread_across_slots_and_partitions(spark):
    docs = table(spark, make_corpus({"a": 600}) + [(-1, "word " * 10, None, "a")] * 305)
    mixture = mix_sources(
        docs, table(spark, [("a", 1.0)], WEIGHTS_SCHEMA), block_words=10
    )
    slots = [
        segment.slot for segment in mixture.segments.filter("doc_id = -1").collect()
    ]
    quintile_counts = Counter(5 * slot // 905 for slot in slots)
    assert len(slots) == 305 and all(
        40 <= quintile_counts[quintile] <= 82 for quintile in range(5)
    )

    mixed = mixed_documents(docs, mixture, piece_rows=10).withColumn(
        "task", spark_partition_id()
    )
    result = mixed.collect()
    assert bag(row[:-1] for row in result) == bag(docs)
    assert max(Counter(row.task for row in result if row.doc_id == -1).values()) <= 100
