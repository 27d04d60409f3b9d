"""Column expressions for parsing individual CSV lines.

``from_csv`` requires one schema for all rows and does not expose field counts or unclosed quotes.
Input validation needs per-file schemas and both checks, so these expressions parse the raw text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)


@dataclass(frozen=True)
class Dialect:
    """CSV format options, with the same names and defaults as Spark's CSV reader."""

    sep: str = ","
    quote: str = '"'
    escape: str = "\\"

    @property
    def inside_quotes(self) -> str:
        """Regex for quoted text. Possessive quantifiers keep it linear and avoid stack overflow."""
        quote = re.escape(self.quote)
        escape = re.escape(self.escape)
        escaped = quote * 2 if quote == escape else f"{escape}[{quote}{escape}]?+"
        return f"(?:[^{quote}{escape}]++|{escaped})*+"


_INSIDE_QUOTES = Dialect().inside_quotes
_NEXT_FIELD = rf',((?:"{_INSIDE_QUOTES})?+[^,]*+)'


def _unquoted(field: Column) -> Column:
    content = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"?', "$1")
    unescaped = regexp_replace(content, r'\\(["\\])', "$1")
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, removing enclosing quotes but preserving whitespace.

    A quoted field ends at its closing quote, or at the end of the line if unclosed. Inside it,
    commas are literal and a backslash escapes a quote or another backslash.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_NEXT_FIELD))
    return when(line.contains('"'), transform(fields, _unquoted)).otherwise(
        split(line, ",")
    )


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))


def has_open_quote(line: Column, dialect: Dialect = Dialect()) -> Column:
    """Return whether the line ends inside a quoted field."""
    sep = re.escape(dialect.sep)
    quote = re.escape(dialect.quote)
    open_field = quote + dialect.inside_quotes
    closed_field = f"(?>(?:{open_field}{quote}|(?!{quote})).*?{sep})"
    return line.contains(dialect.quote) & line.rlike(
        rf"(?s)\A{closed_field}*+{open_field}\z"
    )


def can_close_quote(line: Column, dialect: Dialect = Dialect()) -> Column:
    """Return whether the line could close a quoted field opened on an earlier line."""
    sep = re.escape(dialect.sep)
    quote = re.escape(dialect.quote)
    closing_pattern = rf"\A{dialect.inside_quotes}{quote} *(?:{sep}|\z)"
    return line.contains(dialect.quote) & line.rlike(closing_pattern)


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return trim(line) == ""
