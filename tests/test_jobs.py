"""Test the output written by the ingestion, validation and derived table jobs."""

import re

import pytest

from roadlens.jobs import derived_tables, storage
from roadlens.jobs.charge_files import csv_delivery_check
from roadlens.plain_sql import sql_for
from roadlens.sources.files import write_files
from roadlens.sources.schemas import TABLES
from roadlens.sources.tables import load_table
from tests.seven_crashes import write_inputs
from tests.tables import assert_matches_sql, bag, fetch_rows


def test_load_preserves_data_and_overwrites_existing_tables(spark, awkward, tmp_path):
    output = str(tmp_path / "tables")
    storage.load_tables(spark, write_inputs(tmp_path), output)
    source_dfs = {name: load_table(spark, awkward, name) for name in TABLES}
    inputs = {name: str(tmp_path / name) for name in TABLES}
    for name, df in source_dfs.items():
        write_files(
            df.select([c.upper() for c in sorted(df.columns)]), inputs[name], "csv"
        )
    control_totals = storage.load_tables(spark, inputs, output).collect()
    for name, df in source_dfs.items():
        expected = [[value or None for value in row] for row in df.collect()]
        assert bag(load_table(spark, output, name).select(df.columns)) == bag(expected)
        string_column_count = sum(dtype == "string" for _, dtype in df.dtypes)
        cells = [value for row in expected for value in row[:string_column_count]]
        crash_ids = {row[0] for row in expected} - {None}
        char_count = sum(len(cell or "") for cell in cells)
        assert (
            name,
            len(expected),
            len(crash_ids),
            cells.count(None),
            char_count,
        ) in control_totals


def test_nothing_is_loaded_if_an_input_is_missing(spark, tmp_path):
    missing_path = str(tmp_path / "lost.csv")
    with pytest.raises(FileNotFoundError, match=re.escape(missing_path)):
        storage.load_tables(
            spark,
            write_inputs(tmp_path) | {"damages": missing_path},
            f"{tmp_path}/tables",
        )
    assert not (tmp_path / "tables").exists()


def test_counts_match_across_file_formats(spark, awkward, tmp_path):
    paths_by_format = {
        name: str(tmp_path / name) for name in ("parquet", "json", "orc")
    }
    for file_format, path in paths_by_format.items():
        write_files(load_table(spark, awkward, "damages"), path, file_format)
    counts_sql = "SELECT damaged_property, count(*), count(DISTINCT crash_id) FROM damages GROUP BY 1"
    assert bag(
        storage.compare_copies(spark, "damages", "damaged_property", paths_by_format)
    ) == bag(
        (file_format, *row)
        for row in fetch_rows(awkward, counts_sql)
        for file_format in paths_by_format
    )


def test_export_returns_rows_read_back_from_csv(spark, awkward, tmp_path):
    damages_df = load_table(spark, awkward, "damages")
    assert bag(storage.export_csv(damages_df, str(tmp_path), single_file=True)) == bag(
        [(value or "").strip(" ") or None for value in row]
        for row in damages_df.collect()
    )


def test_every_delivered_line_is_accepted_or_quarantined(spark, tmp_path):
    # Synthetic input files with one line for each validation error.
    bad_lines = {
        3: ("charge,CRASH_ID", "repeated_header"),
        4: ('"CUT, SH', "open_quote"),
        5: ("A,2,EXTRA", "field_count"),
        6: ("A,2 ", "bad_crash_id"),
    }
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    lines = [
        "charge,CRASH_ID",
        '"A, \\"B\\"",01',
        *(line for line, _ in bad_lines.values()),
        " ",
    ]
    (input_dir / "a.csv").write_text("\n".join(lines))
    (input_dir / "b.csv").write_text("CRASH_ID,OFFENCE\n3,A\n")
    summary_df = csv_delivery_check(
        spark, {"charge_csv_lines": input_dir}, str(output_dir)
    )
    quarantined = [(1, n, *bad_line) for n, bad_line in bad_lines.items()] + [
        (2, 2, "3,A", "bad_header")
    ]
    assert bag(spark.read.parquet(f"{output_dir}/quarantine")) == bag(quarantined)
    accepted_df = spark.read.parquet(f"{output_dir}/accepted")
    assert accepted_df.collect() == [(1, 2, "01", None, None, 'A, "B"', None)]
    assert bag(summary_df) == bag(
        [
            (1, "accepted", 1, 2),
            *((file_id, reason, 1, n) for file_id, n, _, reason in quarantined),
        ]
    )


@pytest.mark.parametrize(
    "name", ["crash_summary_table", "driver_record_table", "typed_unit_table"]
)
def test_derived_tables_overwrite_existing_data(spark, awkward, tmp_path, name):
    job = getattr(derived_tables, name)
    write_files(spark.range(5), str(tmp_path), "parquet")
    job(spark, awkward, str(tmp_path))
    assert_matches_sql(spark.read.parquet(str(tmp_path)), awkward, sql_for(job))
