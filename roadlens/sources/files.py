"""Readers and writers for folders of CSV, Parquet, JSON and ORC files."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadlens.functions.csv_lines import (
    Dialect,
    can_close_quote,
    has_open_quote,
    is_blank,
)
from roadlens.operators.frames import local_table, union_by_name
from roadlens.sources.filesystem import glob_paths, qualify_path
from roadlens.sources.scratch import create_scratch_folder

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_GLOB_METACHAR_PATTERN = re.compile(r"([\\*?\[\]{}])")
# Maximum concurrent partition writers per task. Beyond this, Spark sorts the task's remaining rows.
_MAX_OPEN_FILES = 48


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    multiline: bool | None = None,
    mixed_headers: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV file, folder or glob with every column as a string.

    Empty fields and missing trailing fields are null; extra fields are dropped. Without a
    ``header`` the columns are ``_c0``, ``_c1`` and so on. Other ``options`` are passed to Spark's
    reader, such as ``escape='"'`` for files that escape quotes by doubling them.

    The executors first scan the files as plain text. Each file is then read using its own header,
    and only files with a line break inside quotes are parsed as ``multiline``, which makes them
    non-splittable. Setting ``multiline`` explicitly and disabling ``mixed_headers`` skips that
    scan; a header mismatch then fails the job.
    """
    mixed_headers = header and mixed_headers

    def read_paths(paths: str | list[str], has_multiline: bool) -> DataFrame:
        use_multiline = has_multiline if multiline is None else multiline
        reader = spark.read.options(header=header, multiLine=use_multiline, **options)
        return reader.csv(paths, enforceSchema=mixed_headers or not header)

    paths_by_layout = defaultdict(list)
    if multiline is None or mixed_headers:
        dialect_options = {
            name: options[name]
            for name in ("sep", "quote", "escape")
            if options.get(name)
        }
        for file_path, first_line_hash, has_multiline in _inspect_csv_files(
            spark, path, Dialect(**dialect_options)
        ):
            paths_by_layout[mixed_headers and first_line_hash, has_multiline].append(
                file_path
            )
    if len(paths_by_layout) <= 1:
        return read_paths(
            path, any(has_multiline for _, has_multiline in paths_by_layout)
        )
    return union_by_name(
        *(
            read_paths(paths, has_multiline)
            for (_, has_multiline), paths in paths_by_layout.items()
        )
    )


def _inspect_csv_files(
    spark: SparkSession, path: str, dialect: Dialect
) -> list[tuple[str, int, bool]]:
    """Return the glob-escaped path, first-line hash and multiline flag of each non-blank file.

    A multiline record has one line that closes its quote for every one or two lines that appear to
    leave a quote open. Truncated lines have no closing line and must not be merged with later lines.
    """
    line = col("value")
    in_first_block = col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).select(
        "value",
        col("_metadata.file_path").alias("file"),
        when(in_first_block, monotonically_increasing_id()).alias("position"),
    )
    open_quote_count = count_if(has_open_quote(line, dialect))
    close_quote_count = count_if(can_close_quote(line, dialect))
    file_stats = (
        lines.filter(~is_blank(line))
        .groupBy("file")
        .agg(
            min_by(xxhash64(line), "position"),
            open_quote_count.between(1, 2 * close_quote_count),
        )
    )
    return [
        (
            _GLOB_METACHAR_PATTERN.sub(r"\\\1", unquote(uri)),
            first_line_hash,
            has_multiline,
        )
        for uri, first_line_hash, has_multiline in sorted(file_stats.collect())
    ]


def _create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising ``ValueError`` if ``rows`` reads from ``path``.

    Spark clears the target folder before reading, so overwriting it would destroy the input.
    """
    spark = rows.sparkSession
    if glob_paths(spark, f"{path}/*"):
        target_prefix = f"{qualify_path(spark, path)}/"
        input_folders = {unquote(uri).rpartition("/")[0] for uri in rows.inputFiles()}
        if any(
            f"{qualify_path(spark, folder)}/".startswith(target_prefix)
            for folder in input_folders
        ):
            raise ValueError(
                f"Cannot replace {path}, because it holds input of the same job"
            )
    return rows.write.mode("overwrite")


def write_csv(
    rows: DataFrame, path: str, single_file: bool = False, trim: bool = True
) -> None:
    """Overwrite a folder with CSV files that each include a header.

    ``trim`` strips spaces and control characters around each value. ``single_file`` runs the last
    stage of ``rows`` as one task, so it is best suited to small or materialized results.
    """
    _create_overwrite_writer(rows.coalesce(1) if single_file else rows, path).options(
        header=True,
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
        timestampNTZFormat=_TIMESTAMP_FORMAT,
    ).csv(path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table in any Spark file format, with consistent values across formats.

    Providing a ``schema`` skips JSON schema inference and allows reading an empty folder. CSV
    columns are always read as strings, with names taken from the header.
    """
    if file_format == "csv":
        return read_csv(spark, path)
    return spark.read.load(path, format=file_format, schema=schema)


def write_files(rows: DataFrame, path: str, file_format: str) -> None:
    """Overwrite a folder with ``rows`` in any Spark file format, preserving values."""
    if file_format == "csv":
        write_csv(rows, path, trim=False)
    elif file_format == "json":
        writer = _create_overwrite_writer(rows, path).option(
            "timestampNTZFormat", _TIMESTAMP_FORMAT
        )
        writer.json(path, ignoreNullFields=False)
    else:
        _create_overwrite_writer(rows, path).save(path, format=file_format)


def overwrite_table(rows: DataFrame, path: str | None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` (a scratch folder if unset) and read it back."""
    spark = rows.sparkSession
    path = path or create_scratch_folder(spark, "output")
    write_files(rows, path, "parquet")
    return read_files(spark, path, "parquet", rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``rows``.

    Rebalancing prevents every task from writing a small file to every partition, while still
    splitting large partitions across tasks.
    """
    writer = rows.hint("rebalance", partition_column).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)


def append_partitioned(rows: DataFrame, path: str, partition_column: str) -> None:
    """Append ``rows`` to a Parquet table partitioned by ``partition_column``."""
    rows.hint("rebalance", partition_column).write.parquet(
        path, mode="append", partitionBy=partition_column
    )


@contextmanager
def _with_session_default(
    rows: DataFrame, setting: str, value: str
) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session with an extra config default, isolated from other jobs."""
    spark = rows.sparkSession
    view_name = f"roadlens_{uuid4().hex}"
    session = spark.newSession()
    merged_conf = {setting: value} | spark.conf.getAll
    for conf_key, conf_value in merged_conf.items() - session.conf.getAll.items():
        session.conf.set(conf_key, conf_value)
    rows.createGlobalTempView(view_name)
    try:
        yield session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def overwrite_partitioned_table(
    rows: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Overwrite the entire partitioned Parquet table at ``path`` and read it back.

    The rows are neither shuffled nor sorted: each task writes one file per partition value it sees.
    If a join has spread the rows over many small tasks, rebalance by ``partition_column`` first.
    """
    with _with_session_default(
        rows, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    ) as isolated_df:
        writer = _create_overwrite_writer(isolated_df, path)
        writer.option("partitionOverwriteMode", "static").parquet(
            path, partitionBy=partition_column
        )
    return read_files(rows.sparkSession, path, "parquet", rows.schema)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    if not glob_paths(spark, path):
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)
