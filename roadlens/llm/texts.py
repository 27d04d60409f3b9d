"""Helpers for word tokenization and for applying Python functions to text columns."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD = r"[^\x20\x09-\x0D]+"
_NON_ASCII_NON_LETTERS = regex.compile(r"[^\x00-\x7f](?<![\p{L}\p{M}])")
_LOWER_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_CHUNK_BYTES = 2**18
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def letter_runs(text: str) -> list[bytes]:
    """Extract case-folded runs of Unicode letters as UTF-8, dropping digits and punctuation."""
    if not text.isascii():
        text = _NON_ASCII_NON_LETTERS.sub(" ", text.casefold())
    return text.encode().translate(_LOWER_LETTERS).split()


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive hashes."""
    mixed = first * _ODD_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(32)) ^ second) * _ODD_MULTIPLIER


def hash_tokens(texts: list[str], class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token, in order, and the index of the text it came from.

    ``class_table`` maps each byte value to a character class and must map the space to 0. A token
    is a run of one non-zero class. Its hash covers its length and its first and last eight bytes.
    """
    encoded = [text.encode() for text in texts]
    data = b" ".join([b"", *encoded, b" " * 8])
    classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    start_indices = np.flatnonzero(classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    lengths = (ends - starts).astype(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    shift = 64 - 8 * np.minimum(lengths, 8)
    head = uint64_view[starts] << shift
    tail = uint64_view[np.maximum(starts, ends - 8)] << shift
    cumulative_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in encoded])
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(cumulative_counts, prepend=0)
    )
    return combine_hashes(head + lengths, tail), text_indices


def text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield small batches of complete texts from an Arrow column, treating nulls as empty."""
    chunk, size = [], 0
    for value in texts.cast(pa.large_binary()):
        chunk.append((value.as_py() or b"").decode(errors="replace"))
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_text_chunks(
    func: Callable[[list[str]], Iterable], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to text batches in an Arrow UDF; it returns one ``return_type`` value per text."""
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [pa.array(func(chunk), arrow_type) for chunk in text_chunks(texts)]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    return arrow_udf(apply, sql_type)(column)
