"""Toxicity severity scoring using ordinal regression on bag-of-words features."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, lit, log

from roadlens.llm.ordinal import fit_ordinal, sigmoid
from roadlens.llm.rows import sample_per_class
from roadlens.llm.texts import letter_runs, map_text_chunks
from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.operators.ranking import top_k
from roadlens.sources.scratch import materialize

# A word is a candidate feature if it is at least this many times as frequent in toxic texts as in
# clean ones, and the difference is statistically significant (G statistic above 6.6, or p < 0.01).
_MIN_LIFT = 8
_MIN_EVIDENCE = 6.6


@dataclass(frozen=True)
class SeverityModel:
    """Word weights, ``grades`` in ascending order, and the thresholds between adjacent grades."""

    weights: dict[bytes, float]
    grades: tuple[int, ...] = (0,)
    thresholds: tuple[float, ...] = ()


def _matching_terms(terms: Iterable[bytes]) -> Column:
    """Return the sorted subset of ``terms`` that occurs in each text."""
    terms = frozenset(terms)

    def find_terms(texts: list[str]) -> list[list[bytes]]:
        return [sorted(terms.intersection(letter_runs(text))) for text in texts]

    return map_text_chunks(find_terms, "array<binary>")


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DataFrame:
    """Sample the ``text`` and ``grade`` of up to ``max_examples`` labelled documents per grade.

    ``labels`` has ``doc_id`` and an integer ``grade``, which is 0 for clean texts. Rows with nulls
    or a negative grade are dropped. Texts are deduplicated, keeping the highest grade.
    """
    valid_labels = labels.select("doc_id", "grade").dropna().filter(col("grade") >= 0)
    sampled = materialize(
        sample_per_class(valid_labels, "grade", max_examples).drop("class_size")
    )
    labelled = lookup_with_auto_broadcast(
        docs.select("doc_id", "text").dropna(), sampled, ["doc_id"], "inner"
    )
    return materialize(labelled.groupBy("text").agg(F.max("grade").alias("grade")))


def _candidate_terms(examples: DataFrame, max_terms: int) -> list[bytes]:
    """Select the words most associated with toxic examples, by descending G statistic."""
    count_exprs = [
        count_if(col("grade") > 0).alias("toxic"),
        F.count("*").alias("texts"),
    ]
    total_toxic, total_texts = examples.agg(*count_exprs).first()
    if total_toxic in (0, total_texts):
        return []
    toxic_rate = total_toxic / total_texts
    words = map_text_chunks(
        lambda texts: [set(letter_runs(text)) for text in texts], "array<binary>"
    )
    counts = (
        examples.select("grade", explode(words).alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )

    def g_contribution(observed: Column, expected_rate: float) -> Column:
        return (
            2
            * observed
            * log(greatest(observed, lit(1)) / (col("texts") * expected_rate))
        )

    toxic = col("toxic")
    clean = col("texts") - col("toxic")
    significant = (
        counts.filter(toxic / toxic_rate >= _MIN_LIFT * clean / (1 - toxic_rate))
        .withColumn(
            "evidence",
            g_contribution(toxic, toxic_rate) + g_contribution(clean, 1 - toxic_rate),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )
    return [
        bytes(row["term"])
        for row in top_k(significant, max_terms, "evidence", "term").collect()
    ]


def _term_sets(
    examples: DataFrame, terms: list[bytes]
) -> list[tuple[list[bytes], int, int]]:
    """Count examples by matched term set and grade, as sorted (terms, grade, count) tuples."""
    counts = (
        examples.select(_matching_terms(terms).alias("terms"), "grade")
        .groupBy("terms", "grade")
        .count()
    )
    return sorted(
        (list(map(bytes, row[0])), row[1], row[2]) for row in counts.collect()
    )


def _fit(
    terms: list[bytes], term_sets: Sequence[tuple], penalty: float
) -> SeverityModel:
    if not term_sets:
        return SeverityModel({})
    term_lists, labels, counts = zip(*term_sets)
    rows_by_term = defaultdict(list)
    for row, matched in enumerate(term_lists):
        for term in matched:
            rows_by_term[term].append(row)
    grades, levels = np.unique(labels, return_inverse=True)
    columns = [np.array(rows_by_term[term]) for term in terms]
    weights, thresholds = fit_ordinal(columns, levels, np.array(counts, float), penalty)
    positive_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return SeverityModel(
        positive_weights, tuple(grades.tolist()), tuple(thresholds.tolist())
    )


def fit_severity(
    examples: DataFrame,
    max_terms: int = 2_000,
    penalty: float = 0.5,
    escalate_at: Sequence[int] = (),
) -> SeverityModel:
    """Fit a model with up to ``max_terms`` features on :func:`sample_labelled_examples` output.

    Binary labels can be refined with ``escalate_at``. An initial fit identifies the abusive terms,
    and each toxic example's grade increases by one for every threshold that its count of distinct
    abusive terms reaches. With no examples, the model classifies every text as clean.
    """
    terms = _candidate_terms(examples, max_terms)
    term_sets = _term_sets(examples, terms)
    model = _fit(terms, term_sets, penalty)
    if not escalate_at or not model.weights:
        return model
    abusive = {
        term
        for term, weight in model.weights.items()
        if 2 * weight > model.thresholds[0]
    }

    def escalate_grade(matched: list[bytes], grade: int) -> int:
        return grade and grade + sum(
            len(abusive.intersection(matched)) >= n for n in escalate_at
        )

    regraded = [
        (matched, escalate_grade(matched, grade), count)
        for matched, grade, count in term_sets
    ]
    return _fit(terms, regraded, penalty)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each row, returning ``doc_id``, ``severity``, ``p_toxic``, ``grade`` and ``toxic``.

    ``severity`` is the expected grade and ``p_toxic`` is the probability of a grade above 0.
    ``grade`` is the median grade (the lower one on a tie), and ``toxic`` is true if it is above 0.

    The full text is scored and each word counts once regardless of frequency, so clean text around
    an insult does not dilute it. Null and empty texts get the lowest score. Duplicate rows and rows
    with a null ``doc_id`` are scored normally.
    """
    terms = frozenset(model.weights)
    grades = np.array(model.grades)

    def predict(texts: list[str]) -> Iterator[tuple]:
        term_lists = [sorted(terms.intersection(letter_runs(text))) for text in texts]
        scores = [sum(map(model.weights.get, matched)) for matched in term_lists]
        exceedance_probs = sigmoid(np.subtract.outer(scores, model.thresholds))
        grade_probs = -np.diff(exceedance_probs, prepend=1, append=0)
        median = grades[(exceedance_probs > 0.5).sum(axis=1)]
        columns = grade_probs @ grades, grade_probs @ (grades > 0), median, median > 0
        return zip(*(column.tolist() for column in columns))

    schema = "struct<severity: double, p_toxic: double, grade: int, toxic: boolean>"
    scored = docs.select("doc_id", map_text_chunks(predict, schema).alias("verdict"))
    return scored.select("doc_id", "verdict.*")
