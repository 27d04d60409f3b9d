"""Convert source tables between CSV and other formats, with control totals for reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, length, lit

from roadlens.concurrency import map_concurrently
from roadlens.functions.aggregates import total
from roadlens.operators.frames import union_by_name
from roadlens.sources.files import read_csv, read_files, overwrite_table, write_csv
from roadlens.sources.schemas import TABLES, schema_of
from roadlens.sources.scratch import create_scratch_folder
from roadlens.sources.tables import Source, load_raw_table, require_tables, text_columns


def control_totals(name: str, table: DataFrame) -> DataFrame:
    """Return one reconciliation row with a table's row, crash, null cell and character counts."""
    text_cols = [F.col(f"`{column}`") for column in text_columns(table)]
    null_count = sum(col.isNull().cast("bigint") for col in text_cols)
    char_count = sum(coalesce(length(col), lit(0)).cast("bigint") for col in text_cols)
    return table.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("crash_id").alias("crash_count"),
        total(null_count).alias("null_cells"),
        total(char_count).alias("text_chars"),
    )


def load_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the six CSV inputs as Parquet tables and return control totals for the written data.

    Columns are matched by header name and remain strings. Nothing is written unless all inputs
    exist. The ``output`` folder can then be used as a source that is much faster to query than CSV.
    """
    require_tables(spark, source, TABLES)
    output = output or create_scratch_folder(spark, "tables")

    def ingest_table(name: str) -> DataFrame:
        stored = overwrite_table(
            load_raw_table(spark, source, name), f"{output}/{name}.parquet"
        )
        return control_totals(name, stored)

    return union_by_name(*map_concurrently(spark, ingest_table, TABLES))


def export_csv(table: DataFrame, folder: str, single_file: bool = False) -> DataFrame:
    """Overwrite ``folder`` with the table as CSV, trimming values, and read the export back."""
    write_csv(table, folder, single_file)
    return read_csv(table.sparkSession, folder, mixed_headers=False)


def compare_copies(
    spark: SparkSession, table: str, column: str, copies: Mapping[str, str]
) -> DataFrame:
    """Count rows and distinct crashes per value of ``column`` in each copy of a source table.

    ``copies`` maps file formats to folders. Lossless copies produce identical counts.
    """
    copy_dfs = (
        read_files(spark, path, file_format, schema_of(table)).select(
            lit(file_format).alias("file_format"), column, "crash_id"
        )
        for file_format, path in copies.items()
    )
    return (
        union_by_name(*copy_dfs)
        .groupBy("file_format", column)
        .agg(
            count("*").alias("row_count"),
            count_distinct("crash_id").alias("crash_count"),
        )
    )
