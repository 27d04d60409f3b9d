"""Tests for monthly incremental loads: batching, out-of-order data, idempotency and recovery."""

import re
from datetime import date, datetime

import pytest

from roadlens.functions.times import month_of
from roadlens.jobs import monthly
from roadlens.jobs.monthly import current_units_upsert, incremental_make_casualties
from roadlens.plain_sql import sql_for
from roadlens.sources.tables import load_table
from tests.tables import (
    add_file,
    assert_matches_sql,
    make_edge_case_tables,
    bag,
    fetch_rows,
    make_records,
)

JOBS = pytest.mark.parametrize(
    "job", [current_units_upsert, incremental_make_casualties]
)


def list_data_files(folder) -> set:
    return set(folder.rglob("part-*.parquet"))


@JOBS
def test_interrupted_job_resumes_from_last_marker(
    spark, awkward, tmp_path, monkeypatch, job
):
    """The job fails between writing its second step and marking it done, so the step is replayed."""
    touch, markers = monthly.touch, []

    def fail_on_third_marker(session, marker):
        markers.append(marker)
        if len(markers) == 3:
            raise InterruptedError
        touch(session, marker)

    monkeypatch.setattr(monthly, "touch", fail_on_third_marker)
    with pytest.raises(InterruptedError):
        job(spark, awkward, str(tmp_path), months_per_step=2)
    assert_matches_sql(
        job(spark, awkward, str(tmp_path), months_per_step=3), awkward, sql_for(job)
    )
    assert markers[3] == markers[2] and not set(markers[:2]) & set(markers[2:])

    files_before_rerun = list_data_files(tmp_path)
    assert_matches_sql(job(spark, awkward, str(tmp_path)), awkward, sql_for(job))
    assert list_data_files(tmp_path) == files_before_rerun


@JOBS
def test_month_with_late_rows_is_reprocessed(spark, tmp_path, job):
    units = make_edge_case_tables()["unit"]
    late = [
        row
        for row in units[300:]
        if row.get("received_ts") and row["received_ts"].month == 4
    ]
    for rows in (units[:300], late):
        add_file(tmp_path, "unit", rows)
        assert_matches_sql(
            job(spark, tmp_path, f"{tmp_path}/output"), tmp_path, sql_for(job)
        )


def test_later_months_are_recomputed_after_interrupted_backfill(
    spark, tmp_path, monkeypatch
):
    job = incremental_make_casualties
    output = f"{tmp_path}/output"
    columns = "crash_id unit_nbr veh_make_id received_ts"
    rows = [
        (str(n), "1", "A", datetime(2022, month, 1))
        for n, month in enumerate([1, 2, 1])
    ]
    add_file(tmp_path, "unit", make_records(columns, *rows[:2]))
    job(spark, tmp_path, output)
    add_file(tmp_path, "unit", make_records(columns, rows[2]))
    with monkeypatch.context() as patch:
        patch.setattr(monthly, "_steps", lambda months, _size: [months[:1]])
        job(spark, tmp_path, output)
    assert_matches_sql(job(spark, tmp_path, output), tmp_path, sql_for(job))


@JOBS
def test_processed_deliveries_can_be_removed_from_source(spark, awkward, tmp_path, job):
    units = load_table(spark, awkward, "unit")
    for predicate in ("IS NOT TRUE", "IS TRUE"):
        delivery_df = units.filter(f"(received_ts >= '2022-04-01') {predicate}")
        result = job(spark, {"unit": delivery_df}, str(tmp_path))
    assert_matches_sql(result, awkward, sql_for(job))


@JOBS
def test_source_can_be_partitioned_by_received_month(spark, awkward, tmp_path, job):
    units = load_table(spark, awkward, "unit").withColumn(
        "received_month", month_of("received_ts")
    )
    units.write.parquet(f"{tmp_path}/unit.parquet", partitionBy="received_month")
    assert_matches_sql(job(spark, tmp_path, months_per_step=4), awkward, sql_for(job))


def test_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    units = load_table(spark, awkward, "unit")
    for predicate in (
        "month(received_ts) > 3",
        "received_ts IS NULL",
        "month(received_ts) <= 3",
    ):
        monthly.compact_current_units(spark, str(tmp_path), min_growth=0)
        monthly.merge_reports(units.filter(predicate), str(tmp_path))
    current = monthly.read_current_units(spark, str(tmp_path))
    assert_matches_sql(current, awkward, sql_for(current_units_upsert))

    monthly.merge_reports(units, str(tmp_path))
    monthly.compact_current_units(spark, str(tmp_path))
    compacted = monthly.read_current_units(spark, str(tmp_path))
    assert bag(compacted) == bag(current)
    assert all("/compacted/batch=3/" in file for file in compacted.inputFiles())


def test_rows_with_null_keys_are_quarantined(spark, awkward, tmp_path):
    current_units_upsert(spark, awkward, str(tmp_path), months_per_step=4)
    assert bag(
        spark.read.parquet(f"{tmp_path}/set_aside").drop("received_month")
    ) == bag(
        fetch_rows(awkward, "FROM unit WHERE crash_id IS NULL OR unit_nbr IS NULL")
    )


def test_correction_retracts_old_values_without_rewriting_earlier_months(
    spark, tmp_path
):
    columns = "crash_id unit_nbr veh_make_id tot_injry_cnt death_cnt received_ts"
    output = tmp_path / "output"
    first = [
        ("1", n, make, "2", "1", datetime(2022, 1, 31, 23))
        for n, make in zip("123", "AAB")
    ]
    add_file(tmp_path, "unit", make_records(columns, *first))
    incremental_make_casualties(spark, tmp_path, str(output))
    january_files = list_data_files(output)
    corrections = [("1", n, "C", "0", "1", datetime(2022, 3, 1)) for n in "23"]
    add_file(tmp_path, "unit", make_records(columns, *corrections))
    january = date(2022, 1, 1)
    march = date(2022, 3, 1)
    assert bag(incremental_make_casualties(spark, tmp_path, str(output))) == bag(
        [
            (january, "A", 2, 6),
            (january, "B", 1, 3),
            (march, "A", 1, 3),
            (march, "C", 2, 2),
        ]
    )
    assert january_files < list_data_files(output)


def delivery(spark, folder, *rows: tuple) -> dict:
    """Build a unit source containing only the given (crash, make, injuries, month, day) rows."""
    columns = "crash_id unit_nbr veh_make_id tot_injry_cnt death_cnt received_ts"
    reports = [
        (crash, "1", make, n, "0", datetime(2022, *day))
        for crash, make, n, *day in rows
    ]
    return {
        "unit": spark.read.parquet(
            str(add_file(folder, "unit", make_records(columns, *reports)))
        )
    }


def test_same_size_delivery_is_merged_and_quarantined_rows_are_preserved(
    spark, tmp_path
):
    first = [("1", "A", "1", 1, 5), ("2", "A", "1", 1, 5), (None, "EARLY", "0", 1, 5)]
    second = [("1", "B", "1", 1, 9), ("3", "C", "1", 1, 9), (None, "LATE", "0", 1, 9)]
    for rows in (first, second):
        current = current_units_upsert(
            spark, delivery(spark, tmp_path, *rows), f"{tmp_path}/out"
        )
    assert bag(current.select("crash_id", "veh_make_id")) == bag(["1B", "2A", "3C"])
    current_units_upsert(
        spark, delivery(spark, tmp_path, *first, *second), f"{tmp_path}/out"
    )
    quarantined = spark.read.parquet(f"{tmp_path}/out/set_aside").select("veh_make_id")
    assert bag(quarantined) == bag([("EARLY",), ("LATE",)])


def test_late_rows_are_merged_into_archived_month_after_failure(
    spark, tmp_path, monkeypatch
):
    job = incremental_make_casualties
    output = f"{tmp_path}/out"
    first = [("1", "A", "1", 1, 5), ("2", "A", "1", 1, 5), ("3", "C", "7", 2, 1)]
    job(spark, delivery(spark, tmp_path, *first), output)
    # Same January row count as before: one row is superseded by a stored row, the other in February.
    late = delivery(spark, tmp_path, ("1", "X", "9", 1, 2), ("3", "B", "1", 1, 9))

    def simulate_failure(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "replace_partitions", simulate_failure)
        job(spark, late, output)
    january = date(2022, 1, 1)
    february = date(2022, 2, 1)
    assert bag(job(spark, delivery(spark, tmp_path), output)) == bag(
        [
            (january, "A", 2, 2),
            (january, "B", 1, 1),
            (february, "A", 2, 2),
            (february, "C", 1, 7),
        ]
    )


def test_each_step_pushes_down_its_time_range_filter(
    spark, awkward, monkeypatch, capsys
):
    monkeypatch.setattr(
        monthly, "merge_reports", lambda reports, _output: reports.explain()
    )
    current_units_upsert(spark, awkward, months_per_step=2)
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)ReadSchema", capsys.readouterr().out
    )
    assert len(pushed_filters) == 3 and all(
        "received_ts" in filters for filters in pushed_filters
    )
