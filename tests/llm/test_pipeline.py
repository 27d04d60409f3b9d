"""Test the corpus pipeline stage by stage on synthetic cases, and end to end."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from roadlens.sources.scratch import materialize
from tests.llm.corpus import make_edge_case_documents, prose, table
from tests.llm.test_packing import assert_gapless
from tests.tables import bag


def test_each_stage_processes_previous_stage_output(spark):
    langs = ["aa", "bb", "cc"]
    sources = ["web", "books"]
    rows = [
        (n, prose(n, 300, langs[n % 3]), langs[n % 3], sources[n % 2])
        for n in range(30)
    ]
    # The password is a dummy test value.
    rows += [
        (40, rows[0][1].upper()),
        (41, f"{prose(41)} password=made-up-42"),
        (42, "1 2 3"),
    ]
    docs, outputs = table(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        outputs.append(docs.collect())
    identified, deduplicated, redacted, mixed, packed = outputs
    assert all(
        list(output[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in outputs[:-1]
    )
    assert sorted(row.doc_id for row in identified) == [*range(30), 40, 41]
    assert sorted(row.doc_id for row in deduplicated) == [*range(30), 41]
    expected_texts = dict(row[:2] for row in rows[:30]) | {
        41: f"{prose(41)} [REDACTED]"
    }
    assert bag((*row[:2], row.n_chars) for row in redacted) == bag(
        (n, text, len(text)) for n, text in expected_texts.items()
    )
    assert set(mixed) <= set(redacted)
    assert Counter(row.source for row in mixed) == {"books": 30, "web": 15, None: 2}
    assert bag(row[:1] for row in packed) == bag(row[:1] for row in mixed)
    assert_gapless(packed, 4096)


def test_every_stage_handles_edge_case_rows(spark):
    docs = table(spark, make_edge_case_documents())
    id_counts = {
        name: Counter(row.doc_id for row in stage(spark, docs, "unused").collect())
        for name, stage in corpus_pipeline.STAGES
    }
    assert 903 in id_counts["language_id"] and not {900, 901, 902} & set(
        id_counts["language_id"]
    )
    assert id_counts["near_dedup"] == {900: 1, 903: 1, 904: 1, 905: 2, None: 1}
    assert id_counts["secret_scan"] == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert id_counts["source_mixing"] == {903: 1, 904: 2, 905: 6, None: 2}
    assert id_counts["packing"] > id_counts["secret_scan"]


@pytest.mark.parametrize("stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix])
def test_row_selection_shuffles_document_text_once(spark, setting, capsys, stage):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = materialize(table(spark, [(n, prose(n), "aa", "web") for n in range(4)]))
    stage(spark, docs, "unused").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"\brow#\d+\b", columns)
            ]
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert corpus_pipeline.run(spark, {"documents": table(spark, [])}).collect() == []
