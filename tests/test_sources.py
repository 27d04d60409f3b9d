"""Tests for readers, writers and scratch storage."""

import gzip
import itertools
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from roadlens.operators.frames import local_table
from roadlens.sources.batch_table import BatchTable
from roadlens.sources.files import read_csv, read_files, write_csv, write_files
from roadlens.sources.lines import read_numbered_lines
from roadlens.sources.scratch import materialize, create_scratch_folder
from roadlens.sources.tables import load_table
from tests.tables import bag

# Synthetic data: all short combinations of characters that cause quoting or parsing problems.
_CSV_EDGE_CASE_CHARS = ["", "a", " ", '"', "\\", ",", "\n", "\r", "#", "\xa0"]
TEXTS = [
    None,
    "NA",
    "007",
    "x" * 100_000,
    *map("".join, itertools.product(_CSV_EDGE_CASE_CHARS, repeat=3)),
]


@pytest.fixture
def texts(spark):
    return local_table(spark, [(text, text) for text in TEXTS], "a string, b string")


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_round_trip_preserves_all_values(spark, texts, tmp_path, file_format):
    write_files(texts, str(tmp_path), file_format)
    assert bag(read_files(spark, str(tmp_path), file_format)) == bag(texts)


def test_csv_round_trip_only_changes_empty_strings_to_null(spark, texts, tmp_path):
    write_files(texts, str(tmp_path), "csv")
    assert bag(read_files(spark, str(tmp_path), "csv")) == bag(
        [text or None] * 2 for text in TEXTS
    )


def test_csv_export_trims_whitespace_and_overwrites_output(spark, texts, tmp_path):
    write_csv(texts.repartition(3), str(tmp_path))
    assert [file.read_bytes()[:4] for file in tmp_path.glob("*.csv")] == [b"a,b\n"] * 3
    write_csv(texts, str(tmp_path), single_file=True)
    assert len(list(tmp_path.glob("*.csv"))) == 1
    trimmed = [[(text or "").strip(" \r\n") or None] * 2 for text in TEXTS]
    assert bag(read_csv(spark, str(tmp_path))) == bag(trimmed)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_overwriting_folder_containing_input_is_rejected(spark, tmp_path, file_format):
    write_files(spark.range(3), f"{tmp_path}/my tables/unit", "parquet")
    df = read_files(spark, f"{tmp_path}/my tables/unit", "parquet")
    for target in ("my tables/unit", "my tables/", "my tables/other/.."):
        with pytest.raises(ValueError, match="holds input"):
            write_files(df, f"{tmp_path}/{target}", file_format)
    for _ in range(2):
        write_files(df, f"{tmp_path}/my tables/un", file_format)
    assert df.count() == 3


def test_reads_ragged_csv_rows_with_and_without_header(spark, tmp_path):
    file = tmp_path / "people.csv"
    file.write_text("Name,Age\nAda,029\nBo\nCy,25,extra\n")
    expected = [("Ada", "029"), ("Bo", None), ("Cy", "25")]
    assert read_csv(spark, str(file)).collect() == expected
    headerless = read_csv(spark, str(file), header=False)
    assert (headerless.columns, headerless.collect()) == (
        ["_c0", "_c1"],
        [("Name", "Age"), *expected],
    )


def test_reads_custom_csv_dialect(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ID;PROPERTY\n1;"6"" PIPE; BENT"\n')
    assert read_csv(spark, str(tmp_path), sep=";", escape='"').collect() == [
        ("1", '6" PIPE; BENT')
    ]


def test_only_files_with_quoted_newlines_use_multiline_mode(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    (tmp_path / "large.csv").write_text(
        "ID,PROPERTY\n" + '1,"POLE, \\"BENT\\""\n' * 1000
    )
    (tmp_path / "breaks.csv").write_text('ID,PROPERTY\n2,"FENCE\nAND GATE"\n')
    # Synthetic truncated record: its unclosed quote must not consume the next line.
    (tmp_path / "cut.csv").write_text('ID,PROPERTY\n3,"WALL, CR\n4,"SIGN, POST"\n')
    df = read_csv(spark, str(tmp_path))
    edge_case_rows = [("2", "FENCE\nAND GATE"), ("3", "WALL, CR"), ("4", "SIGN, POST")]
    assert bag(df) == bag([("1", 'POLE, "BENT"')] * 1000 + edge_case_rows)
    assert len(bag(df.filter("id = '1'").selectExpr("spark_partition_id()"))) >= 8


def test_quoted_newlines_are_detected_in_custom_dialect(spark, tmp_path):
    (tmp_path / "a.csv").write_text('ID;PROPERTY;NOTE\n1;"6""\nPIPE\\";x\n')
    df = read_csv(spark, str(tmp_path), sep=";", escape='"')
    assert df.collect() == [("1", '6"\nPIPE\\', "x")]


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\nID,CHARGE\n1,A\n")
    (tmp_path / "b [new] 100%.csv").write_text("\ncharge,id\nB,2\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"DESK,ID\nNORTH,3\n"))
    (tmp_path / "nothing.csv").write_text("")
    assert bag(read_csv(spark, str(tmp_path)).select("id", "charge", "desk")) == bag(
        [("1", "A", None), ("2", "B", None), ("3", None, "NORTH")]
    )
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path), mixed_headers=False).collect()


def test_csv_timestamps_are_parsed_as_timestamp_ntz(spark, tmp_path):
    file = tmp_path / "units.csv"
    file.write_text("CRASH_ID,CRASH_TS\n1,2022-03-13 02:30:00.000001\n2,yesterday\n")
    units = load_table(spark, {"unit": file}, "unit")
    assert units.dtypes == [("crash_id", "string"), ("crash_ts", "timestamp_ntz")]
    assert units.collect() == [("1", datetime(2022, 3, 13, 2, 30, 0, 1)), ("2", None)]


def test_line_numbers_are_preserved_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 1000)
    files = {1: [f"line {n}" if n % 9 else "" for n in range(800)], 2: ["only"]}
    for number, lines in files.items():
        (tmp_path / f"{number}.csv").write_text("\n".join(lines) + "\n")
    assert bag(read_numbered_lines(spark, str(tmp_path)).drop("file_path")) == bag(
        (number, *line)
        for number, lines in files.items()
        for line in enumerate(lines, start=1)
    )


def test_uncommitted_batch_is_ignored_then_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == []
    table.append(spark.range(2))
    # Simulate an interrupted write with a truncated Parquet file.
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_bytes(b"PAR1 cut short")
    assert table.read().count() == 2
    table.append(spark.range(2, 5))
    assert (table.batches(), bag(table.read())) == ([0, 1], bag(spark.range(5)))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
