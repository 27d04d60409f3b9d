"""Exact sums of decimal strings with any number of fractional digits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    lpad,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    rpad,
    size,
    sort_array,
    struct,
    trim,
    when,
)

_BLOCK_DIGITS = 9
_BLOCK = 10**_BLOCK_DIGITS
_WIDE_DECIMAL = "decimal(38,0)"


def _add_block(state: Column, block: Column) -> Column:
    remainder = pmod(state["sum"], lit(_BLOCK))
    carry = ((state["sum"] - remainder) / _BLOCK).cast(_WIDE_DECIMAL)
    return struct(
        (block["sum"] + carry).cast(_WIDE_DECIMAL).alias("sum"),
        (state["has_fraction"] | (remainder != 0)).alias("has_fraction"),
    )


def truncated_sum(
    df: DataFrame, key_col: str, value_col: str, times: str, name: str
) -> DataFrame:
    """Sum ``value_col`` multiplied by ``times`` per key, truncating only the total toward zero.

    Values must be null or strings that pass :func:`roadlens.functions.numbers.is_number`. A key
    with only nulls returns null. With doubles, adding 0.1 ten times gives less than 1, so values
    are summed in nine-digit blocks, propagating carries from the least significant block.
    """
    text = trim(value_col)
    integer_part = lpad(regexp_extract(text, "[0-9]+", 0), _BLOCK_DIGITS, "0")
    digits = concat(integer_part, regexp_extract(text, "[.]([0-9]*)", 1))
    blocks = df.select(
        key_col,
        when(text.startswith("-"), -col(times))
        .otherwise(col(times))
        .alias("signed_times"),
        posexplode_outer(
            regexp_extract_all(digits, lit(f"[0-9]{{1,{_BLOCK_DIGITS}}}"), 0)
        ).alias("place", "block"),
    )
    block_value = rpad("block", _BLOCK_DIGITS, "0").cast("decimal(9,0)") * col(
        "signed_times"
    )
    block_sums = collect_list(when(col("place").isNotNull(), struct("place", "sum")))
    initial_state = struct(
        lit(0).cast(_WIDE_DECIMAL).alias("sum"), lit(False).alias("has_fraction")
    )
    floored_sum = aggregate(
        sort_array(block_sums, asc=False), initial_state, _add_block
    )
    totals = (
        blocks.groupBy(key_col, "place")
        .agg(F.sum(block_value).alias("sum"))
        .groupBy(key_col)
        .agg(when(size(block_sums) > 0, floored_sum).alias("floor"))
    )
    truncation_offset = ((col("floor.sum") < 0) & col("floor.has_fraction")).cast("int")
    return totals.select(
        key_col, (col("floor.sum") + truncation_offset).cast("bigint").alias(name)
    )
