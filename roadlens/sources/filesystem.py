"""File system helpers built on the Spark session's Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a path or glob pattern."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of a path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


class TemporaryFolder:
    """A new, uniquely named folder in ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _get_filesystem_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path).close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a plain or compressed text file, or ``None`` if absent."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    jvm = spark._jvm
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        filesystem.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = filesystem.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return next(
            (line for line in iter(reader.readLine, None) if line.strip()), None
        )
    finally:
        stream.close()
