"""Read text files with line numbers, so that errors can be reported by file and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from roadlens.operators.joins import lookup_with_auto_broadcast
from roadlens.operators.ranking import add_global_row_number
from roadlens.sources.scratch import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, folder or glob as ``file_id``, ``line_nbr`` and ``line_text``.

    Files are numbered from 1 in order of ``file_path``, which is also returned. Large files are
    still read in parallel blocks: lines are numbered within each block, and only the per-block
    line counts are accumulated per file.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *(
                col(f"_metadata.{field}").alias(field, metadata={})
                for field in block_keys
            ),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        )
    )
    block_stats = materialize(
        lines.groupBy(block_keys).agg(
            F.max("id").alias("last_id"), count("*").alias("size")
        )
    )
    last_line_number = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    file_ids = add_global_row_number(
        block_stats.select("file_path").distinct(), ["file_path"], "file_id"
    )
    block_offsets = block_stats.withColumn("last_line", last_line_number).join(
        file_ids, "file_path"
    )
    return lookup_with_auto_broadcast(lines, block_offsets, block_keys).select(
        col("file_id").cast("bigint"),
        (col("last_line") - col("last_id") + col("id")).alias("line_nbr"),
        "line_text",
        "file_path",
    )
