"""Helpers for creating and combining DataFrames."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation on the shared key can replace an outer join of per-table
    aggregates: it needs only one shuffle and avoids join fan-out.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which runs without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
