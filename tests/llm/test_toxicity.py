"""Test toxicity severity grading against a known model and held-out labels."""

import numpy as np
import pytest

from roadlens.llm.ordinal import fit_ordinal
from roadlens.llm.queries import toxicity_severity
from roadlens.llm.toxicity import (
    SeverityModel,
    fit_severity,
    sample_labelled_examples,
    score_severity,
)
from roadlens.sources.tables import load_tables
from tests.llm.corpus import make_edge_case_documents, prose, table
from tests.tables import bag

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 4)) < 0.3
    weights = [0, 1, 2, 3]
    thresholds = [1, 2.5, 4]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        list(map(np.flatnonzero, features.T)), grades, np.ones(len(grades)), 0
    )
    assert fitted[0] == pytest.approx(weights, abs=0.1)
    assert fitted[1] == pytest.approx(thresholds, abs=0.1)


def test_expected_severity_matches_hand_computed_values(spark):
    # Odds of 3:1 and 1:3 of exceeding the thresholds give grade probabilities of 1/4, 1/2, 1/4.
    model = SeverityModel({b"grack": np.log(27)}, (0, 1, 4), (np.log(9), np.log(81)))
    result = score_severity(
        table(spark, [(1, "“GRACK”, grack!"), (2, "grackle")]), model
    ).collect()
    assert result[0][1:] == pytest.approx((1.5, 0.75, 1, True))
    assert result[1][1:] == pytest.approx((0.1 + 3 / 82, 0.1, 0, False))


def test_learns_labelled_grades_and_scores_edge_case_rows(spark):
    # The insults are nonsense words invented for the test.
    insults = ["", "grack", "grack snorv", "grack snorv blurt"]
    rows = [(n, f"{prose(n)} {insults[n % 4]}") for n in range(120)]
    long_toxic_doc = (800, f"{prose(1, 50_000)} GRACK")
    docs = table(spark, [*rows, long_toxic_doc, *make_edge_case_documents()])
    labels = [(n, n % 4) for n in range(80)] * 2 + [
        (None, 3),
        (900, 3),
        (901, None),
        (777, 1),
    ]
    examples = sample_labelled_examples(
        docs, table(spark, labels, "doc_id bigint, grade int")
    )
    result = score_severity(docs, fit_severity(examples))
    assert bag(result.select("doc_id", "grade")) == bag(
        [
            *((n, n % 4) for n in range(120)),
            (800, 1),
            *((row[0], 0) for row in make_edge_case_documents()),
        ]
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()])
def test_defaults_to_non_toxic_without_labels(spark, rows):
    source = {
        "documents": table(spark, rows),
        "labels": table(spark, [], LABELS_SCHEMA),
    }
    assert bag(toxicity_severity(spark, source)) == bag(
        (r[0], 0.0, 0.0, 0, False) for r in rows
    )


def test_precision_and_recall_on_held_out_sample_labels(spark, sample):
    docs, labels = load_tables(spark, sample, "documents", "labels")
    result = toxicity_severity(
        spark, {"documents": docs, "labels": labels.filter("doc_id % 4 > 0")}
    )
    true_labels = dict(
        labels.filter("doc_id % 4 = 0").select("doc_id", "toxic").collect()
    )
    flagged = [
        true_labels[row.doc_id]
        for row in result.collect()
        if row.toxic and row.doc_id in true_labels
    ]
    assert np.mean(flagged) >= 0.9 and sum(flagged) >= 0.5 * sum(true_labels.values())
