"""Filter texts by their log-likelihood ratio between trusted documents and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, as in importance resampling
(Xie et al., 2023). Case is preserved and each run of punctuation is a token, since both often
signal low-quality text.
"""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadlens.llm.texts import combine_hashes, hash_tokens, map_text_chunks, text_chunks

_WHITE_SPACE = string.whitespace.encode()
_SYMBOLS = b"#*$%&|<>"
_WORD_KINDS = bytes(byte not in _WHITE_SPACE for byte in range(256))
_TOKEN_KINDS = bytes(
    kind + (chr(b) in string.punctuation) for b, kind in enumerate(_WORD_KINDS)
)
_WINDOW_WORDS = 8
_METRICS_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
    " n_repeat_words: bigint, log_ratio: double>"
)


def _ngram_buckets(texts: list[str], num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    unigrams, text_ids = hash_tokens(texts, _TOKEN_KINDS)
    same_text = text_ids[1:] == text_ids[:-1]
    hashes = np.concatenate(
        [unigrams, combine_hashes(unigrams[:-1], unigrams[1:])[same_text]]
    )
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64), np.append(
        text_ids, text_ids[1:][same_text]
    )


def count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket, pre-aggregating within each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                np.add.at(counts, _ngram_buckets(texts, num_buckets)[0], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), num_buckets)


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    num_buckets: int = 2**17,
    prior_count: float = 10,
) -> np.ndarray:
    """Compute each bucket's log probability ratio of ``trusted_docs`` to ``raw_docs``.

    ``prior_count`` is added to both the trusted count and the count expected from the raw corpus,
    smoothing the effect of rare n-grams. If either corpus has no words, all log ratios are 0.
    """
    trusted_counts = count_ngrams(trusted_docs, num_buckets)
    raw_counts = count_ngrams(raw_docs, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + prior_count) / (expected_counts + prior_count))


def _find_repeat_candidates(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> set[int]:
    """Return indices of texts with a duplicate window hash; only these can repeat a word window."""
    for width in (1, 2, 4):
        hashes = combine_hashes(hashes[:-width], hashes[width:])
    id_bits = num_texts.bit_length()
    keys = np.sort(
        hashes >> id_bits << id_bits | text_ids[: len(hashes)].view(np.uint64)
    )
    return set((keys[1:][keys[1:] == keys[:-1]] % 2**id_bits).tolist())


def _count_repeated_words(words: list[bytes]) -> int:
    word_ids = {
        word: index.to_bytes(4, "little") for index, word in enumerate(set(words))
    }
    encoded = b"".join(map(word_ids.get, words))
    width = 4 * _WINDOW_WORDS
    windows = [
        encoded[start : start + width]
        for start in range(0, len(encoded) - width + 1, 4)
    ]
    is_repeated = np.array([0, *map(Counter(windows).get, windows)]) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS)))


def _compute_metrics(texts: list[str], log_ratios: np.ndarray) -> Iterator[tuple]:
    buckets, text_ids = _ngram_buckets(texts, len(log_ratios))
    ngram_counts = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    mean_log_ratios = (
        np.bincount(text_ids, log_ratios[buckets], len(texts)) / ngram_counts
    )
    hashes, text_ids = hash_tokens(texts, _WORD_KINDS)
    word_counts = np.bincount(text_ids, minlength=len(texts))
    repeat_candidates = _find_repeat_candidates(hashes, text_ids, len(texts))
    for index, text in enumerate(texts):
        encoded = text.encode()
        lines = [line for line in encoded.split(b"\n") if line.strip()]
        yield (
            word_counts[index],
            len(text) - len(encoded) + len(encoded.translate(None, _WHITE_SPACE)),
            len(encoded) - len(encoded.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeated_words(encoded.split()) if index in repeat_candidates else 0,
            mean_log_ratios[index],
        )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, full-text quality metrics, ``base_failed`` and ``kept``.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the
    words inside repeated 8-word windows. ``base_failed`` flags texts with too few words or too many
    repeated words. Any other text is kept if its ``log_ratio``, the mean over its n-grams, is at
    least ``threshold``.

    Null or empty texts get 0 for every metric and are not kept. Duplicate rows and rows without
    ``doc_id`` are scored like any other row.
    """
    metrics = map_text_chunks(
        lambda texts: _compute_metrics(texts, log_ratios), _METRICS_SCHEMA
    )
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    num_words = col("n_words")
    base_failed = (num_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * num_words
    )
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )
