"""Tests for published outputs: tables partitioned by crash month and the person release file."""

import re
from collections import Counter
from datetime import date, datetime
from functools import partial

from roadlens.jobs import sharing
from roadlens.jobs.cleaning import clean_table
from roadlens.jobs.sharing import (
    open_period,
    person_release_file,
    tables_by_crash_month,
)
from roadlens.operators.joins import lookup
from roadlens.plain_sql import sql_for
from roadlens.sources.files import read_csv, overwrite_partitioned_table, write_files
from roadlens.sources.schemas import PERSON_KEY, TABLES
from roadlens.sources.tables import load_table
from tests.tables import assert_matches_sql, bag, fetch_rows, make_records, write_tables


def test_month_partitions_colocate_crash_rows_and_overwrite_previous_output(
    spark, awkward, tmp_path
):
    output = str(tmp_path / "by month")
    tables_by_crash_month(spark, awkward, output)
    for name in TABLES:
        stored = load_table(spark, output, name).drop("crash_month")
        assert bag(stored) == bag(fetch_rows(awkward, f"FROM {name}"))

    march = datetime(2022, 3, 31, 23)
    april = datetime(2022, 4, 1)
    folder = write_tables(
        tmp_path,
        unit=make_records("crash_id crash_ts", ("1", april), ("2", april)),
        primary_person=make_records("crash_id crash_ts", ("1", march)),
        damages=make_records("crash_id", "1", "2", "3"),
    )
    tables_by_crash_month(spark, folder, output)
    period = open_period(spark, output, date(2022, 1, 1), date(2022, 3, 31))
    result = [
        (name, row.crash_id)
        for name, table in period.items()
        for row in table.collect()
    ]
    assert result == [("unit", "1"), ("primary_person", "1"), ("damages", "1")]


def test_only_units_with_inconsistent_crash_months_are_looked_up(
    spark, tmp_path, monkeypatch
):
    looked_up_ids = []

    def lookup_spy(df, *args):
        if "vin" in df.columns:
            looked_up_ids.extend(row.crash_id for row in df.collect())
        return lookup(df, *args)

    monkeypatch.setattr(sharing, "lookup", lookup_spy)
    march = datetime(2022, 3, 31)
    april = datetime(2022, 4, 1)
    crash_times = (
        ("agreed", april),
        ("earlier", april),
        ("gap", None),
        ("never", None),
        (None, april),
    )
    folder = write_tables(
        tmp_path,
        unit=make_records("crash_id crash_ts", *crash_times),
        primary_person=make_records(
            "crash_id crash_ts", ("earlier", march), ("gap", march)
        ),
    )
    summary = tables_by_crash_month(spark, folder).filter("table_name = 'unit'")
    row_counts = dict(summary.select("crash_month", "row_count").collect())
    assert row_counts == {date(2022, 3, 1): 2, date(2022, 4, 1): 1, None: 2}
    assert sorted(looked_up_ids) == ["earlier", "gap"]


def test_month_partitions_are_exact_with_saturated_bloom_filter(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(
        sharing, "sieve_of_keys", partial(sharing.sieve_of_keys, words=1)
    )
    summary = tables_by_crash_month(spark, awkward)
    assert_matches_sql(summary, awkward, sql_for(tables_by_crash_month))


def test_single_task_writes_many_partitions_without_leaking_session_state(
    spark, tmp_path
):
    df = spark.range(0, 180, 1, 1).selectExpr("id", "id % 60 AS month")
    original_conf = spark.conf.getAll
    assert bag(overwrite_partitioned_table(df, str(tmp_path), "month")) == bag(df)
    assert spark.conf.getAll == original_conf
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]


def test_release_file_matches_brute_force_k_anonymization(spark, tables, tmp_path):
    def generalize(person, level: int) -> tuple:
        zip_code = re.fullmatch("[0-9]{5}", person.drvr_zip or "")
        age = re.fullmatch("(0*[0-9]{1,2})([.][0-9]*)?", person.prsn_age or "")
        area = zip_code and {1: zip_code[0], 2: zip_code[0][:3]}.get(level)
        quasi_ids = (
            area,
            age and int(age[1]) // 10 * 10,
            person.prsn_gndr_id,
            person.prsn_ethnicity_id,
        )
        return quasi_ids if level < 4 else (None,) * 4

    write_files(spark.range(3), str(tmp_path), "csv")
    released = person_release_file(spark, tables, str(tmp_path))
    cleaned = clean_table("primary_person", load_table(spark, tables, "primary_person"))
    pending, outcome_cols = (
        cleaned.dropna(subset=PERSON_KEY).collect(),
        released.columns[6:],
    )
    expected = []
    for level in (1, 2, 3, 4):
        sizes = Counter(generalize(person, level) for person in pending)
        remaining = []
        for person in pending:
            quasi_ids = generalize(person, level)
            if sizes[quasi_ids] >= 5 or level == 4:
                expected.append(
                    (
                        *quasi_ids,
                        level,
                        sizes[quasi_ids],
                        *(person[c] for c in outcome_cols),
                    )
                )
            else:
                remaining.append(person)
        pending = remaining
    assert bag(released) == bag(expected)
    written = read_csv(spark, str(tmp_path))
    assert written.columns == released.columns
    assert bag(written) == bag(
        [None if v in (None, "") else str(v) for v in r] for r in expected
    )
