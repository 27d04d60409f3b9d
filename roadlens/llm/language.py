"""Compression-based language identification.

A text compresses best with a dictionary of its own language. Each language gets a zstandard
raw-content dictionary of its common words, and the language with the smallest output is predicted.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from roadlens.llm.rows import sample_per_class
from roadlens.llm.texts import letter_runs, map_text_chunks, text_chunks

UNDETERMINED = "und"
MIN_MARGIN = 0.01
# Every task holds all dictionaries in memory, so input with more labels than this is rejected.
MAX_LANGUAGES = 1_000
# Compress long texts in frames of this size so that their own words do not displace the dictionary.
_FRAME_BYTES = 2_048
# Zstandard stores tiny inputs raw, whatever the dictionary, unless they end in a compressible run.
_PADDING = bytes(32)
# The fast levels below 5 miss most short matches, which are the ones that distinguish languages.
_COMPRESSION_LEVEL = 6
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, rejected: boolean>"


def learn_dictionaries(
    examples: DataFrame, max_examples: int = 2_000, dictionary_bytes: int = 64 * 1_024
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang``, ordered by descending example count.

    Each holds the words with the highest document frequency in a sample of up to ``max_examples``
    texts. The most frequent words come last, where back-references are cheapest. Duplicate texts
    count once.
    """

    def build_dictionary(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        doc_freq: Counter = Counter()
        for batch in batches:
            for text in chain.from_iterable(text_chunks(batch["text"])):
                doc_freq.update(set(letter_runs(text)))
        words = sorted(doc_freq, key=lambda word: (doc_freq[word], word))
        content = b" ".join([b"", *words, b""])[-dictionary_bytes:]
        yield pa.record_batch(
            {"lang": [key[0]], "class_size": [key[1]], "content": [content]}
        )

    dictionary_rows = (
        sample_per_class(examples.select("lang", "text"), "lang", max_examples)
        .groupBy("lang", "class_size")
        .applyInArrow(
            build_dictionary, "lang string, class_size bigint, content binary"
        )
        .orderBy(desc("class_size"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(dictionary_rows) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")
    return {row["lang"]: bytes(row["content"]) for row in dictionary_rows}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=dictionary)


def _predict_language(
    compressors: dict[str, zstandard.ZstdCompressor], text: str
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = b" ".join([b"", *letter_runs(text), _PADDING])
    frames = [
        data[start : start + _FRAME_BYTES]
        for start in range(0, len(data), _FRAME_BYTES)
    ]
    sizes = {
        lang: sum(map(len, map(compressor.compress, frames)))
        for lang, compressor in compressors.items()
    }
    best, *others = sorted(sizes, key=sizes.get)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def _prediction_column(dictionaries: dict[str, bytes], min_margin: float) -> Column:
    compressors: dict[str, zstandard.ZstdCompressor] = {}

    def predict_batch(texts: list[str]) -> Iterator[tuple[str, float, bool]]:
        if not compressors:
            compressors.update(
                zip(dictionaries, map(_build_compressor, dictionaries.values()))
            )
        for text in texts:
            lang, margin = _predict_language(compressors, text)
            yield lang, margin, lang == UNDETERMINED or margin < min_margin

    return map_text_chunks(predict_batch, _PREDICTION_SCHEMA)


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row's full ``text``.

    The score is the fraction of bytes the best language saves over the second best, or 1 if there
    is only one language. Rows scoring below ``min_margin`` are flagged as rejected but keep their
    prediction. Ties go to the language listed first. Null text and text without letters are
    labelled ``und`` with score 0 and rejected, as is all text if there are no dictionaries.
    Duplicate rows and rows with a null ``doc_id`` are classified like any other.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(dictionaries, min_margin).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def keep_identified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows :func:`identify_languages` accepts, unchanged and without a shuffle."""
    return docs.filter(~_prediction_column(dictionaries, min_margin)["rejected"])
