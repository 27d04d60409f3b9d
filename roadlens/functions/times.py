"""Arithmetic on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def month_of(column: str) -> Column:
    """Truncate a timestamp to the first day of its calendar month."""
    return trunc(col(column).cast("date"), "month")


def report_delay() -> Column:
    """Return the interval from crash to record arrival. Mistyped times can make it negative."""
    return col("received_ts") - col("crash_ts")
