"""Tests that Bloom filter splits preserve all rows and false positives do not change results."""

from functools import partial

import pytest

from roadlens.operators.frames import local_table
from roadlens.operators.sieve import BLOOM_FILTER_WORDS, sieve_of_keys, sieve_of_repeats
from roadlens.plain_sql import sql_for
from roadlens.plans import quality
from tests.tables import assert_matches_sql, bag


@pytest.mark.parametrize("words", [4, BLOOM_FILTER_WORDS])
def test_split_flags_all_duplicates_and_preserves_all_rows(spark, words):
    duplicates = [(None, None), ("1", None), *((str(n), "1") for n in range(100))] * 2
    unique_rows = [(str(n), "2") for n in range(500)]
    df = local_table(spark, duplicates + unique_rows, "crash string, unit string")
    matched, unmatched = map(bag, sieve_of_repeats(df, df.columns, words).split(df))
    assert matched + unmatched == bag(duplicates + unique_rows)
    assert (
        matched == bag(duplicates)
        if words == BLOOM_FILTER_WORDS
        else matched > bag(duplicates)
    )


def test_empty_bloom_filter_matches_no_rows(spark):
    matched, unmatched = sieve_of_keys(spark.range(0), ["id"]).split(spark.range(5))
    assert (matched.count(), unmatched.count()) == (0, 5)


def test_duplicate_audit_is_exact_with_saturated_bloom_filter(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(quality, "sieve_of_repeats", partial(sieve_of_repeats, words=2))
    audit = quality.repeated_rows_audit
    assert_matches_sql(audit(spark, awkward), awkward, sql_for(audit))
