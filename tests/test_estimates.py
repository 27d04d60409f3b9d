"""Test that approximate aggregates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from roadlens.plans import estimates
from tests.tables import fetch_rows


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_crashes_by_state(spark, tables):
    exact_counts = fetch_rows(
        tables,
        """SELECT drvr_lic_state_id, count(*), count(DISTINCT crash_id), count(DISTINCT drvr_zip)
        FROM primary_person GROUP BY 1""",
    )
    actual = estimates.approx_crashes_by_state(spark, tables).collect()
    assert {row[0]: row[1:] for row in actual} == {
        state: (people, approx_count(crashes), approx_count(zips))
        for state, people, crashes, zips in exact_counts
    }


def test_crashes_by_state_with_high_cardinality_and_empty_or_null_zips(spark):
    persons_df = spark.range(600_000).selectExpr(
        "string(id % 2) AS drvr_lic_state_id",
        "string(id) AS crash_id",
        "if(id % 2 = 0, NULL, '') AS drvr_zip",
    )
    actual_df = estimates.approx_crashes_by_state(spark, {"primary_person": persons_df})
    assert sorted(actual_df.collect()) == [
        (str(n), 300_000, approx_count(300_000), n) for n in (0, 1)
    ]


def test_vehicles_to_date(spark, tables):
    monthly_vins = fetch_rows(
        tables,
        """SELECT veh_make_id, date_trunc('month', crash_ts)::DATE, list(vin) FROM unit
        WHERE crash_ts IS NOT NULL AND length(vin) = 17 GROUP BY 1, 2 ORDER BY 2""",
    )
    seen_vins, expected = defaultdict(set), {}
    for make, month, vins in monthly_vins:
        seen_vins[make].update(vins)
        expected[make, month] = (
            len(vins),
            approx_count(len(set(vins))),
            approx_count(len(seen_vins[make])),
        )
    actual = estimates.approx_vehicles_to_date(spark, tables).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def assert_frequent_wordings(estimated_counts: dict, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        wording for wording, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for wording, estimate in estimated_counts.items():
        assert exact_counts[wording] >= 0.004 * total
        assert abs(estimate - exact_counts[wording]) <= 0.001 * total


def test_frequent_charges(spark, tables):
    charges = fetch_rows(tables, "SELECT charge FROM charges WHERE charge IS NOT NULL")
    actual = dict(estimates.approx_frequent_charges(spark, tables).collect())
    assert_frequent_wordings(
        actual, Counter(text.upper().strip(" ") for (text,) in charges)
    )


def test_frequent_charges_when_cardinality_exceeds_sketch_capacity(spark):
    charges_df = spark.range(0, 300_000, numPartitions=12).selectExpr(
        """CASE WHEN id % 1000 < 5 THEN 'AT THE LIMIT' WHEN id % 1000 < 8 THEN 'TOO RARE'
        WHEN id < 100000 THEN 'HOT' ELSE string(id) END AS charge"""
    )
    actual = dict(
        estimates.approx_frequent_charges(spark, {"charges": charges_df}).collect()
    )
    assert_frequent_wordings(
        actual, Counter(charges_df.toArrow()["charge"].to_pylist())
    )


def test_report_delay_quantiles(spark, tables):
    delays = defaultdict(list)
    for crash_ts, received_ts in fetch_rows(
        tables, "SELECT crash_ts, received_ts FROM unit"
    ):
        if crash_ts and received_ts:
            seconds = int((received_ts - crash_ts) / timedelta(seconds=1))
            delays[crash_ts.date().replace(day=1)].append(seconds)
    actual = estimates.approx_report_delay_quantiles(spark, tables).collect()
    assert {row[0]: row[1] for row in actual} == {
        month: len(d) for month, d in delays.items()
    }
    for month, report_count, *quantiles in actual:
        sorted_delays = sorted(delays[month])
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert delay in sorted_delays
            assert (
                bisect_left(sorted_delays, delay)
                <= (probability + 0.002) * report_count
            )
            assert (
                bisect_right(sorted_delays, delay)
                >= (probability - 0.002) * report_count
            )
