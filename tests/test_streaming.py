"""Tests for file-based streaming jobs, including mid-stream failure and restart."""

import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

from roadlens.plain_sql import sql_for
from roadlens.sources.files import write_files
from roadlens.sources.tables import load_table
from roadlens.streaming import registers, totals, withdrawals
from roadlens.streaming.runner import TriggerConfig, run_stream
from tests.tables import add_file, assert_matches_sql, bag, make_records

JOBS = [
    totals.stream_make_casualties,
    totals.stream_daily_deaths,
    withdrawals.stream_states_without_females,
    registers.stream_distinct_charges,
    registers.stream_licensed_hit_and_run,
    registers.stream_insured_severe_crashes,
]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
ONE_SECOND_TRIGGER = TriggerConfig(interval="1 second")


def fail_before_second_commit(
    stream_df, write_batch: Callable, *args, **kwargs
) -> None:
    """Fail after writing the second micro-batch but before Spark commits it, forcing a replay."""

    def write_then_fail(batch_df, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("test stop")

    run_stream(stream_df, write_then_fail, *args, **kwargs)


def test_late_female_record_permanently_retracts_crash(spark, setting, tmp_path):
    setting("spark.sql.shuffle.partitions", 2)
    output, snapshots = f"{tmp_path}/output", []
    steps = [
        (
            [("1", "MALE", "A"), ("1", None, "B"), ("2", "MALE", "B")],
            [("A", 1), ("B", 2)],
        ),
        ([("1", "FEMALE", "C"), (None, "FEMALE", "B")], [("B", 1)]),
        ([("1", "MALE", "A"), ("2", "MALE", None)], [("B", 1), (None, 1)]),
        ([("2", "MALE", "B"), ("3", "MALE", "B")], [("B", 3), (None, 1)]),
        ([("2", "FEMALE", "B"), ("1", "FEMALE", "A")], [("B", 1)]),
    ]
    for new_rows, _ in steps:
        records = make_records("crash_id prsn_gndr_id drvr_lic_state_id", *new_rows)
        add_file(tmp_path, "primary_person", records)
        withdrawals.stream_states_without_females(spark, tmp_path, output)
        snapshots.append(totals.read_totals(spark, output))
    # Snapshot isolation: each reader sees the version it opened, regardless of later batches.
    assert list(map(bag, snapshots)) == [bag(expected) for _, expected in steps]


def test_micro_batch_contains_only_updated_crashes(
    spark, setting, tmp_path, monkeypatch
):
    setting("spark.sql.shuffle.partitions", 2)
    crash_ids_per_batch = []

    def run_stream_spy(stream_df, _write_batch, *args, **kwargs) -> None:
        def record_crash_ids(batch_df, _batch_id: int) -> None:
            crash_ids_per_batch.append({row.crash_id for row in batch_df.collect()})

        run_stream(stream_df, record_crash_ids, *args, **kwargs)

    monkeypatch.setattr(withdrawals, "run_stream", run_stream_spy)
    for crash_ids in ("123456", "27"):
        add_file(tmp_path, "primary_person", make_records("crash_id", *crash_ids))
        withdrawals.stream_states_without_females(spark, tmp_path, f"{tmp_path}/output")
    assert crash_ids_per_batch == [set("123456"), set("27")]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    add_file(tmp_path, "unit", [{"veh_make_id": "A"}])
    totals.stream_make_casualties(spark, tmp_path, f"{tmp_path}/output")
    os.utime(add_file(tmp_path, "unit", [{"veh_make_id": "A"}]), (10**9, 10**9))
    result = totals.stream_make_casualties(spark, tmp_path, f"{tmp_path}/output")
    assert result.collect() == [("A", 2, None)]


def test_processing_time_trigger_waits_for_new_files(spark, tmp_path):
    add_file(tmp_path, "unit", [{"veh_make_id": "A"}])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.stream_make_casualties, spark, tmp_path, None, ONE_SECOND_TRIGGER
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                staged_file = add_file(
                    tmp_path / "elsewhere", "unit", [{"veh_make_id": "A"}]
                )
                staged_file.rename(tmp_path / "unit.parquet" / "later.parquet")
                query.processAllAvailable()
            finally:
                query.stop()
    assert future.result().collect() == [("A", 2, None)]


def test_stream_supports_csv_source(spark, awkward, tmp_path):
    write_files(load_table(spark, awkward, "primary_person"), str(tmp_path), "csv")
    result = totals.stream_daily_deaths(spark, {"primary_person": tmp_path})
    assert_matches_sql(result, awkward, sql_for(totals.stream_daily_deaths))
