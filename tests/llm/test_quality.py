"""Test quality metrics and likelihood ratios against brute force, and verdicts on held-out labels."""

import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from roadlens.llm.quality import fit_log_ratios, score_quality
from roadlens.llm.queries import quality_verdicts
from roadlens.sources.tables import load_tables
from tests.llm.corpus import make_edge_case_documents, table
from tests.tables import bag

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ESCAPED_PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = re.compile(
    rf"[{ESCAPED_PUNCTUATION}]+|[^{ESCAPED_PUNCTUATION}\x20\x09-\x0D]+"
)


def measures(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    symbols, duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        duplicate_lines,
        repeated_words,
        failed,
        not failed,
    )


@pytest.mark.parametrize("count", [0, 1, 999])
def test_metrics_match_brute_force_and_determine_verdict_without_trusted_docs(
    spark, count
):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "b ",
        "é\n",
        "\n",
        "#|\r\n",
        "12345678x12345678 ",
        "12345678y12345678 ",
    ]
    rows = [(n, "".join(rng.choices(parts[n % 7 :][:3], k=n))) for n in range(90)]
    rows = (make_edge_case_documents() + rows)[:count]
    labels = table(spark, [(None, 1), (1, None)], "doc_id bigint, quality int")
    result = quality_verdicts(
        spark, {"documents": table(spark, rows), "labels": labels}
    )
    assert bag(result.drop("log_ratio")) == bag(
        (n, *measures(text or "")) for n, text, *_ in rows
    )


def test_log_ratio_matches_unhashed_ngram_reference(spark):
    def extract_ngrams(text: str) -> list:
        return [*TOKEN_PATTERN.findall(text), *pairwise(TOKEN_PATTERN.findall(text))]

    texts = [
        "The cat sat, the dog ran.",
        "the dog sat",
        "BUY!! the|cat BUY!!",
        "",
        "cat",
    ]
    trusted, raw = (
        Counter(n for text in corpus for n in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    log_ratios = {
        n: math.log((trusted[n] + 1) / (raw[n] * trusted.total() / raw.total() + 1))
        for n in raw
    }
    docs = table(spark, list(enumerate(texts)))
    result = score_quality(
        docs, fit_log_ratios(docs.filter("doc_id < 2"), docs, prior_count=1), 0, 0
    )
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text)))
        / max(len(extract_ngrams(text)), 1)
        for text in texts
    ]
    assert [row[-2:] for row in result.collect()] == [
        (x >= 0, pytest.approx(x)) for x in expected
    ]


def test_accuracy_on_held_out_sample_labels(spark, sample):
    docs, labels = load_tables(spark, sample, "documents", "labels")
    result = quality_verdicts(
        spark, {"documents": docs, "labels": labels.filter("doc_id % 2 = 0")}
    )
    held_out = (
        result.filter("NOT base_failed")
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in held_out) >= 0.98 * len(held_out)
    assert any(not row.kept for row in held_out)
