"""Document tokenization into pieces of token ids that fit in a training sequence."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from os import PathLike, environ

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, posexplode
from tokenizers import Tokenizer

from roadlens.llm.texts import text_chunks

ID_BYTES = 4
# These limits keep each Python worker's word-to-token-ids cache at about 100 MB.
_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_BYTES = 40
# A sentinel that is rare in real text, used to delimit words encoded in a single call.
_WORD_SEPARATOR = b"\x01"
_WORDS_PER_CALL = 200


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(encoding.ids, "<u4").tobytes()


def _encode_each(tokenizer: Tokenizer, words: list[bytes]) -> Iterator[bytes]:
    sep_ids = _encode(tokenizer, _WORD_SEPARATOR)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        parts = (
            _encode(tokenizer, (b" " + _WORD_SEPARATOR + b" ").join(batch)).split(
                sep_ids
            )
            if sep_ids
            else []
        )
        unambiguous = len(parts) == len(batch) and not any(
            len(ids) % ID_BYTES for ids in parts
        )
        yield from (
            parts if unambiguous else (_encode(tokenizer, word) for word in batch)
        )


def _encode_by_word(
    tokenizer: Tokenizer, cache: defaultdict, texts: list[bytes]
) -> list[bytes]:
    """Encode texts using a word cache. A cache miss inserts an empty buffer that is filled later."""
    initial_size = len(cache)
    word_buffers = [list(map(cache.__getitem__, text.split())) for text in texts]
    new_words = list(islice(reversed(cache), len(cache) - initial_size))
    for word, ids in zip(new_words, _encode_each(tokenizer, new_words), strict=True):
        cache[word].extend(ids)
        cache[word] = ids
        if len(word) > _MAX_CACHED_WORD_BYTES:
            del cache[word]
    if len(cache) > _MAX_CACHED_WORDS:
        # Frequent words tend to be cached early, so evict the newest entries.
        for _ in range(len(cache) - _MAX_CACHED_WORDS * 9 // 10):
            cache.popitem()
    return list(map(b"".join, word_buffers))


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into pieces every ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (the token offset within the document),
    ``length`` and ``ids`` (little-endian uint32 values).

    ``by_word`` encodes each distinct word once, which is many times faster. It produces the same
    ids only if the tokenizer splits on whitespace and discards it.

    A null or empty text produces one piece containing ``eos_id``. Every row is tokenized
    independently and in full, including duplicates and rows with a null ``doc_id``.
    """
    # Workers reuse broadcast values, so the word cache persists across tasks.
    sc = docs.sparkSession.sparkContext
    broadcast_state = sc.broadcast(
        (Tokenizer.from_file(str(tokenizer_file)), defaultdict(bytearray))
    )
    eos = eos_id.to_bytes(ID_BYTES, "little")
    piece_bytes = max_length * ID_BYTES

    def encode(texts: list[bytes]) -> list[bytes]:
        tokenizer, cache = broadcast_state.value
        if by_word:
            return _encode_by_word(tokenizer, cache, texts)
        return [_encode(tokenizer, text) for text in texts]

    def split_into_pieces(ids: bytes) -> list[bytes]:
        ids += eos
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in text_chunks(batch["text"]):
                encoded = encode([text.encode() for text in texts])
                pieces = pa.array(
                    map(split_into_pieces, encoded), pa.list_(pa.binary())
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids[: len(texts)], "pieces": pieces}
                )
                doc_ids = doc_ids[len(texts) :]

    return (
        docs.select(col("doc_id").cast("bigint"), "text")
        .mapInArrow(tokenize, "doc_id bigint, pieces array<binary>")
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * max_length).alias("start"),
            (octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
            "ids",
        )
    )
