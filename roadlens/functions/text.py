"""Text normalization, so that inconsistently formatted values compare equal."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    when,
)

_PADDING = " \t\xa0"


def wording(column: str) -> Column:
    """Uppercase and trim free text, preserving internal spaces and accents."""
    return trim(F.upper(column))


def plain_label(column: str) -> Column:
    """Uppercase and trim a label, collapsing spaces, tabs and non-breaking spaces to one space."""
    text, upper = col(column), F.upper(column)
    # Fast path: nearly every label has only single spaces, which need no regex.
    is_dirty = text.contains("  ") | text.contains("\t") | text.contains("\xa0")
    return trim(
        when(is_dirty, regexp_replace(upper, f"[{_PADDING}]+", " ")).otherwise(upper)
    )


def _is_padded(column: str) -> Column:
    """Check for leading or trailing whitespace, which is much cheaper than trimming it."""
    text = col(column)
    return reduce(
        operator.or_, (text.startswith(pad) | text.endswith(pad) for pad in _PADDING)
    )


def unpadded(column: str) -> Column:
    """Trim spaces, tabs and non-breaking spaces from an ID; return null if the result is empty."""
    text = col(column).cast("string")
    trimmed = nullif(btrim(column, lit(_PADDING)), lit(""))
    return when(_is_padded(column), trimmed).when(text != "", text)


def repaired_zip(column: str) -> Column:
    """Trim a ZIP code, drop its +4 suffix and restore leading zeros; leave other text unchanged."""
    digits = regexp_extract(unpadded(column), r"\A([0-9]{3,5})(-[0-9]{4})?\z", 1)
    # Five-character values with no surrounding whitespace are left unchanged, even if non-numeric.
    is_dirty = (length(column) != 5) | _is_padded(column)
    return when(is_dirty & (digits != ""), lpad(digits, 5, "0")).otherwise(col(column))


def five_digit_zip(column: str) -> Column:
    """Return a ZIP code without its suffix, or null if it does not start with five digits."""
    return when(col(column).rlike(r"\A[0-9]{5}"), substring(column, 1, 5))
