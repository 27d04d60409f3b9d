"""A Parquet table written in numbered batches, so that job retries are idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.frames import local_table
from roadlens.sources.filesystem import glob_paths, get_folder_size


@dataclass(frozen=True)
class BatchTable:
    """A folder with one ``batch=<number>`` partition per write.

    A batch is committed only once Spark writes its ``_SUCCESS`` marker, so readers never see a
    partial write and the job can simply retry that batch. Without a ``schema``, the table cannot
    be read until it has a committed batch.
    """

    spark: SparkSession
    path: str
    schema: str | None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, overwriting any earlier attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(batch_id), mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch after the latest committed one."""
        self.write(df, max(self.batches(), default=-1) + 1)

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches, defaulting to all currently committed batches."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if batch_ids:
            return self.spark.read.load(
                list(map(self._folder, batch_ids)), "parquet", self.schema
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return local_table(self.spark, [], self.schema)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self.read(self.batches()[-1:])

    def size(self, batch_ids: list[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            get_folder_size(self.spark, self._folder(batch_id))
            for batch_id in batch_ids
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
