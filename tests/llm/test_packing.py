"""Test sequence packing against a reference tokenizer, brute force, known optima and a round trip."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm.packing import assemble_sequences, pack_pieces
from roadlens.llm.packing_plan import solve_knapsack, plan_sequences
from roadlens.llm.queries import TOKENIZER_NAME, sequence_packing
from roadlens.llm.tokens import token_pieces
from tests.llm.corpus import make_edge_case_documents, prose, table
from tests.tables import bag


def assert_gapless(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


def count_planned_sequences(histogram: dict, capacity: int) -> int:
    planned_counts = Counter()
    patterns = plan_sequences(histogram, capacity)
    for contents, count in patterns:
        assert (
            count > 0
            and sum(length * copies for length, copies in contents) <= capacity
        )
        for length, copies in contents:
            planned_counts[length] += copies * count
    assert planned_counts == histogram
    return sum(count for _, count in patterns)


@pytest.mark.parametrize("seed", range(5))
def test_knapsack_finds_highest_value_pattern(seed):
    prices = np.random.default_rng(seed).random(9) * np.arange(9)
    candidates = itertools.combinations_with_replacement(range(9), 8)
    max_value = max(
        prices[list(sizes)].sum() for sizes in candidates if sum(sizes) <= 8
    )
    result = list(solve_knapsack(prices))
    assert sum(result) <= 8 and prices[result].sum() == pytest.approx(max_value)


def test_plan_is_optimal_where_best_fit_needs_20_percent_more_sequences():
    assert count_planned_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900


@pytest.mark.parametrize(("capacity", "times"), [(4096, 1), (4096, 10**8), (1000, 50)])
def test_plans_have_negligible_padding(capacity, times):
    rng = random.Random(1)
    lengths = Counter(
        int(rng.lognormvariate(6.5, 1)) % capacity + 1 for _ in range(5000)
    )
    histogram = {length: count * times for length, count in lengths.items()}
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        count_planned_sequences(histogram, capacity) <= 1.003 * total_tokens / capacity
    )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_documents() + [(n, prose(n, 700)) for n in range(20)]]
)
def test_piece_token_ids_match_reference_tokenizer(spark, rows):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
    )
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    result = sequence_packing(spark, {"documents": table(spark, rows)}).collect()
    assert bag(piece[:5] for piece in result) == bag(expected)
    assert (
        assert_gapless(result, 4096) <= sum(piece[3] for piece in expected) / 4096 + 2
    )


def test_packed_sequences_decode_to_original_texts(spark):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    eos_id = 50_256
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    rows = [(n, f"{prose(n, n % 9)}\n é") for n in range(40)]
    packed = pack_pieces(
        token_pieces(table(spark, rows), tokenizer_path, eos_id, 64), 64
    )
    decoded = []
    for sequence in assemble_sequences(packed).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        assert all(chunk[-1] == eos_id for chunk in chunks)
        decoded += zip(
            sequence.doc_ids,
            (tokenizer.decode(chunk[:-1].tolist()) for chunk in chunks),
        )
    assert bag(decoded) == bag(rows)


def test_packing_is_independent_of_partitioning(spark, setting):
    pieces = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 20 + 1) AS length"
    )
    baseline = pack_pieces(pieces, 20).collect()
    assert_gapless(baseline, 20)
    setting("spark.sql.shuffle.partitions", 3)
    assert bag(pack_pieces(pieces.repartition(5), 20)) == bag(baseline)


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(0,), (5,), (11,), (None,)], "length bigint"), 10)
