"""Fuzzy grouping of strings with their misspellings, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    length,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from roadlens.operators.components import connected_components

# In shorter strings, a one-character edit gives a different word rather than a typo.
_MIN_SHARED_LETTERS = 4


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Hash each string and each of its single-character deletions.

    Two strings share a signature if they differ by one deleted, inserted, substituted or moved
    character. A string's hash is the XOR of the hashes of its (position, character) pairs, so all
    its signatures can be computed from cumulative XORs in time linear in its length.
    """
    letters = texts.select(
        "id",
        "weight",
        length("text").alias("length"),
        posexplode(split("text", "")).alias("position", "letter"),
    )
    letter_hash = xxhash64("position", "letter")
    shifted_hash = xxhash64(col("position") - 1, "letter")
    window = Window.partitionBy("id").orderBy("position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix_hash = bit_xor(letter_hash).over(running_window).bitwiseXOR(letter_hash)
    suffix_hash = (
        bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    )
    excess_length = col("length") - _MIN_SHARED_LETTERS
    signatures = array(
        when(excess_length > 0, prefix_hash.bitwiseXOR(suffix_hash)),
        when(
            (excess_length >= 0) & (col("position") == 0),
            bit_xor(letter_hash).over(full_window),
        ),
    )
    return (
        letters.withColumn("signatures", signatures)
        .select("id", "weight", explode("signatures").alias("signature"))
        .dropna(subset="signature")
    )


def group_misspellings(texts: DataFrame) -> DataFrame:
    """Add a ``group`` column to a table of distinct ``text`` values with ``id`` and ``weight``.

    Each string is linked to the highest-weight string within one typo of it, and the groups are
    the connected components. Two common strings therefore never merge just because a rare
    misspelling is close to both. Strings that share a signature differ by one character, so their
    number is bounded by the string length times the alphabet size.
    """
    best_match = F.max(struct("weight", "id")).over(Window.partitionBy("signature"))
    edges = (
        _build_deletion_signatures(texts)
        .withColumn("heaviest", best_match)
        .groupBy("id")
        .agg(F.max("heaviest")["id"].alias("target"))
    )
    groups = connected_components(edges).toDF("id", "group")
    return texts.join(groups, "id", "left").withColumn("group", coalesce("group", "id"))
