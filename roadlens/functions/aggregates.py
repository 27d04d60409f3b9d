"""Null-safe aggregates that return zero or false for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def any_row(condition: Column | str) -> Column:
    """Return whether any row satisfies the condition."""
    return coalesce(bool_or(condition), lit(False))
