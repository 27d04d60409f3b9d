"""Store intermediate results on shared storage, so that they survive executor loss.

All data is written under the folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.filesystem import TemporaryFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, _get_scratch_root(spark), f"roadlens-{purpose}").path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back to avoid recomputation.

    Downstream steps can prune its columns, and the planner knows its true size when planning joins.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "table")
    df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


class ScratchTable:
    """Like :func:`materialize`, but with a row count and explicit cleanup.

    The count comes from the Parquet footers. An ``Observation`` on the write would avoid that job,
    but in Spark 4.1 it breaks scoring of MLlib models fitted in the same session.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._folder = TemporaryFolder(
            spark, _get_scratch_root(spark), "roadlens-table"
        )
        df.write.parquet(self._folder.path, mode="append")
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)
        self.row_count = self.rows.count()

    def release(self) -> None:
        """Delete the table's files. ``rows`` must not be read afterwards."""
        self._folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, preserving partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    return df.checkpoint()
