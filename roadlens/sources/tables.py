"""Load the crash tables by name.

A *source* specifies where the tables are stored. It is either

* a folder containing each table as ``<name>.parquet`` (a file or a folder of files), or
* a mapping from table names to CSV paths (with a header) or to DataFrames.
"""

from collections.abc import Iterable, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlens.concurrency import map_concurrently
from roadlens.sources.files import read_csv
from roadlens.sources.filesystem import glob_paths
from roadlens.sources.lines import read_numbered_lines
from roadlens.sources.schemas import CHARGE_LINES, TIME_COLUMNS

Source = str | PathLike | Mapping[str, str | PathLike | DataFrame]


def resolve_table(source: Source, name: str) -> str | DataFrame:
    """Return a table's path, or its DataFrame if the source provides one."""
    if not isinstance(source, Mapping):
        return f"{source}/{name}.parquet"
    if name not in source:
        raise ValueError(f"No input is given for the table {name!r}")
    return source[name] if isinstance(source[name], DataFrame) else str(source[name])


def require_tables(spark: SparkSession, source: Source, names: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` with the missing path if any named table does not exist."""
    for name in names:
        location = resolve_table(source, name)
        if isinstance(location, str) and not glob_paths(spark, location):
            raise FileNotFoundError(
                f"The input for the table {name!r} is missing: {location}"
            )


def load_raw_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load a table, lowercasing its column names and leaving its values unchanged."""
    location = resolve_table(source, name)
    if isinstance(location, DataFrame):
        df = location
    elif not isinstance(source, Mapping):
        df = spark.read.parquet(location)
    elif name == CHARGE_LINES:
        df = read_numbered_lines(spark, location)
    else:
        df = read_csv(spark, location)
    lowercase_columns = [column.lower() for column in df.columns]
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)


def load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load a table and cast its time columns to ``timestamp_ntz``. Invalid values become null."""
    df = load_raw_table(spark, source, name)
    timestamp_casts = {
        column: col(column).try_cast("timestamp_ntz")
        for column, dtype in df.dtypes
        if column in TIME_COLUMNS and dtype != "timestamp_ntz"
    }
    return df.withColumns(timestamp_casts) if timestamp_casts else df


def load_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Load several tables concurrently and return them in the requested order."""
    return list(
        map_concurrently(spark, lambda name: load_table(spark, source, name), names)
    )


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of a source table's non-timestamp columns."""
    return [column for column in df.columns if column not in TIME_COLUMNS]
