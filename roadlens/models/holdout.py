"""Time-based train/test split."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

TRAINING_END = date(2023, 7, 1)


def crashed_before(cutoff: date) -> Column:
    """Return whether the crash date is before ``cutoff``, or false if the timestamp is null."""
    return (col("crash_ts").cast("date") < lit(cutoff)).eqNullSafe(True)
