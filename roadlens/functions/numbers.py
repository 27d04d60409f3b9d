"""Parse numbers from strings. Invalid input returns null instead of raising, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    substring_index,
    trim,
    when,
)

_NUMBER = r"\A *[+-]?[0-9]{1,9}([.][0-9]*)? *\z"


def is_number(column: str) -> Column:
    """Match numbers with up to nine integer digits and an optional sign, fraction and padding."""
    return col(column).rlike(_NUMBER)


def parse_count(column: str) -> Column:
    """Parse a string count as an integer, truncating any fractional part."""
    text = col(column)
    # Fast path: nearly every count is a single digit, which needs no regex.
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    integer_part = substring_index(trim(text), ".", 1)
    return (
        when(is_single_digit, text)
        .when(is_number(column), integer_part)
        .try_cast("int")
    )


def _first_number(column: str, pattern: str) -> Column:
    return get(regexp_extract_all(column, lit(pattern), 0), 0).try_cast("int")


def parse_damage_level(column: str) -> Column:
    """Extract the first integer in a damage label, e.g. 3 from 'DAMAGED 3 TO 5'."""
    return _first_number(column, "[0-9]+")


def first_digit(column: str) -> Column:
    """Extract a label's first digit, which keeps mistyped levels within 0 to 9 for the models."""
    return _first_number(column, "[0-9]")


def damage_level() -> Column:
    """Return the higher of a vehicle's two damage levels, or null if neither can be parsed."""
    return greatest(
        parse_damage_level("veh_dmag_scl_1_id"), parse_damage_level("veh_dmag_scl_2_id")
    )


def casualties() -> Column:
    """Return a vehicle's injuries plus deaths, or null if either count cannot be parsed."""
    return parse_count("tot_injry_cnt").cast("bigint") + parse_count("death_cnt")
