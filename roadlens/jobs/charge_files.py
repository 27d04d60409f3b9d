"""Parse and validate incoming charge CSV files, whose headers vary by file.

The ``charge_csv_lines`` table holds one row per line; a source can also map that name to the raw
files. Only headers are broadcast and data lines are parsed without a shuffle, so one huge file is
no slower than many small ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    least,
    lower,
    size,
    struct,
    when,
)

from roadlens.concurrency import map_concurrently
from roadlens.functions.csv_lines import (
    field_at,
    has_open_quote,
    is_blank,
    split_fields,
)
from roadlens.operators.frames import union_by_name
from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.sources.files import overwrite_table
from roadlens.sources.schemas import CHARGE_FIELDS, CHARGE_LINES
from roadlens.sources.scratch import materialize, create_scratch_folder
from roadlens.sources.tables import Source, load_table


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    """Split non-blank data lines into ``fields`` and join each file's header metadata.

    The metadata is the ``header`` text, its column count ``width``, and ``<field>_at`` for each
    charge field: the index of its first case-insensitive match in the header, or -1 if missing.
    """
    header_names = split_fields(lower("line_text"))
    headers = (
        lines.filter(col("line_nbr") == 1)
        .withColumn("names", header_names)
        .select(
            "file_id",
            col("line_text").alias("header"),
            size("names").alias("width"),
            *(
                (array_position("names", field) - 1).cast("int").alias(f"{field}_at")
                for field in CHARGE_FIELDS
            ),
        )
    )
    data_lines = lines.filter((col("line_nbr") != 1) & ~is_blank(col("line_text")))
    with_headers = lookup_with_auto_broadcast(data_lines, headers, ["file_id"])
    return with_headers.withColumn("fields", split_fields(col("line_text")))


def _charge_fields() -> list[Column]:
    return [
        field_at(col("fields"), col(f"{field}_at")).alias(field)
        for field in CHARGE_FIELDS
    ]


def _validation_status() -> Column:
    line = col("line_text")
    has_valid_header = col("header").isNotNull() & (
        least("crash_id_at", "charge_at") >= 0
    )
    return (
        when(~has_valid_header, "bad_header")
        .when(line == col("header"), "repeated_header")
        .when(has_open_quote(line), "open_quote")
        .when(size("fields") != col("width"), "field_count")
        .when(~get("fields", col("crash_id_at")).rlike(r"\A[0-9]+\z"), "bad_crash_id")
        .otherwise("accepted")
    )


def charges_by_header(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each data line into charge fields, resolving columns by name from its file's header.

    No rows are rejected: fields missing from a line or header are null, and extras are dropped.
    """
    lines = load_table(spark, source, CHARGE_LINES)
    return _parse_data_lines(lines).select("file_id", *_charge_fields())


def charges_by_position(
    spark: SparkSession, source: Source, width: int = 5
) -> DataFrame:
    """Parse all non-blank lines, including headers, into columns ``_c0``, ``_c1`` and so on."""
    return (
        load_table(spark, source, CHARGE_LINES)
        .filter(~is_blank(col("line_text")))
        .withColumn("fields", split_fields(col("line_text")))
        .select(
            "file_id",
            *(field_at(col("fields"), i).alias(f"_c{i}") for i in range(width)),
        )
    )


def csv_delivery_check(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate data lines and return the line count and first line number per file and status.

    Valid lines are parsed and written to ``accepted`` under ``output``. Invalid lines are written
    unchanged to ``quarantine`` with the first failed check: ``bad_header`` (missing, or lacking
    the crash ID or charge column), ``repeated_header``, ``open_quote``, ``field_count`` or
    ``bad_crash_id``.
    """
    output = output or create_scratch_folder(spark, "delivery")
    lines = _parse_data_lines(load_table(spark, source, CHARGE_LINES))
    is_valid = col("verdict") == "accepted"
    validated = lines.withColumn("verdict", _validation_status()).select(
        *("file_id", "line_nbr", "verdict"),
        when(is_valid, struct(*_charge_fields())).alias("parsed"),
        when(~is_valid, col("line_text")).alias("line_text"),
    )
    validated = materialize(validated)
    tables = {
        "accepted": validated.filter(is_valid).select(
            "file_id", "line_nbr", "parsed.*"
        ),
        "quarantine": validated.filter(~is_valid).select(
            "file_id", "line_nbr", "line_text", "verdict"
        ),
    }
    written = map_concurrently(
        spark, lambda name: overwrite_table(tables[name], f"{output}/{name}"), tables
    )
    return (
        union_by_name(*written)
        .fillna("accepted", "verdict")
        .groupBy("file_id", "verdict")
        .agg(count("*").alias("line_count"), F.min("line_nbr").alias("first_line_nbr"))
    )
