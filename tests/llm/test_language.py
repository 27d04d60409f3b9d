"""Tests for language identification on held-out documents and edge cases."""

import zlib

from roadlens.llm.language import (
    identify_languages,
    keep_identified,
    learn_dictionaries,
)
from roadlens.llm.queries import language_identification
from tests.llm.corpus import make_edge_case_documents, prose, table
from tests.tables import bag, fetch_rows

LANGUAGES = ["aa", "aa", "bb", "cc"]
EXAMPLES = [(n, prose(n, lang=LANGUAGES[n % 4]), LANGUAGES[n % 4]) for n in range(80)]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels = dict(fetch_rows(sample, "SELECT doc_id, lang FROM documents"))
    predictions = language_identification(spark, sample).collect()
    assert bag(row[:2] for row in predictions) == bag(
        (doc_id, is_held_out(doc_id)) for doc_id in labels
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.rejected for row in predictions) <= 0.01 * len(predictions)


def test_excludes_held_out_labels_from_training_and_handles_edge_cases(spark):
    rows = [
        (doc_id, text, "zz" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in EXAMPLES
    ]
    docs = table(
        spark, [*rows, *make_edge_case_documents(), (950, "12 + 3 = ١٥ \u0301")]
    )
    predictions = language_identification(spark, {"documents": docs}).filter(
        "doc_id IS DISTINCT FROM 904"
    )
    undetermined = [(doc_id, "und") for doc_id in (900, 901, 902, 950, None)]
    edge_case_labels = [
        (903, "aa"),
        (905, "aa"),
        (905, "aa"),
        (905, "bb"),
        (None, "aa"),
        *undetermined,
    ]
    assert bag(predictions.select("doc_id", "lang_pred")) == bag(
        [row[::2] for row in EXAMPLES] + edge_case_labels
    )
    assert bag(predictions.filter("rejected").select("doc_id", "lang_pred")) == bag(
        undetermined
    )


def test_tie_resolves_to_most_frequent_language_and_is_rejected(spark):
    dictionaries = learn_dictionaries(
        table(spark, EXAMPLES), max_examples=10, dictionary_bytes=900
    )
    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert {len(content) for content in dictionaries.values()} == {900}
    docs = table(
        spark, [(1, "Ни один словарь не поможет"), (2, prose(99, lang="cc").upper())]
    )
    assert identify_languages(docs, dictionaries).first() == (1, "aa", 0.0, True)
    assert keep_identified(docs, dictionaries).collect() == docs.collect()[1:]


def test_handles_empty_training_set(spark):
    assert (
        language_identification(spark, {"documents": table(spark, [])}).collect() == []
    )
    predictions = language_identification(
        spark, {"documents": table(spark, [(1, "words")])}
    )
    assert predictions.collect() == [(1, False, "und", 0.0, True)]
