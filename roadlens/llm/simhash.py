"""Near-duplicate document grouping with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct
from xxhash import xxh64_digest

from roadlens.llm.hamming import link_fingerprints
from roadlens.llm.rows import row_key, join_documents
from roadlens.llm.texts import map_text_chunks
from roadlens.operators.components import connected_components
from roadlens.operators.joins import lookup
from roadlens.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
# Small enough that the per-bit counts of a batch fit in uint16.
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting bits found in over half the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a word shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle; a text without words hashes to 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    digests = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``group`` (a representative fingerprint)."""
    fingerprint = map_text_chunks(
        lambda texts: [simhash(text, shingle_words) for text in texts], "bigint"
    )
    hashed = materialize(
        docs.select(row_key("text").alias("row_key"), fingerprint.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(hashed.select("fingerprint").distinct())
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    grouped = lookup(hashed, components.toDF("fingerprint", "group"), ["fingerprint"])
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, the :func:`simhash` of its full ``text``, and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the connected component formed by linking
    fingerprints within Hamming distance ``max_distance``. Fingerprints are deduplicated first, so
    exact duplicates do not increase the search cost.

    Null and empty texts have fingerprint 0 and are linked normally. Duplicate rows are preserved.
    Rows with a null ``doc_id`` are also linked; ``component_id`` is null only if every ``doc_id``
    in the group is null.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    grouped = materialize(grouped.select("row_key.doc_id", "fingerprint", "group"))
    groups = grouped.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    # Singleton groups need no lookup entry. Materializing the rest lets Spark split a skewed join.
    duplicate_groups = materialize(groups.filter("n > 1").drop("n"))
    component = coalesce("first", "doc_id").alias("component_id")
    return lookup(grouped, duplicate_groups, ["group"]).select(
        "doc_id", "fingerprint", component
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per group, choosing the smallest ``doc_id`` (nulls last)."""
    min_key = F.min(struct(isnull("row_key.doc_id"), "row_key"))["row_key"].alias(
        "row_key"
    )
    representatives = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(min_key)
    )
    return join_documents(
        representatives.select("row_key"), docs, row_key("text")
    ).select("row.*")
