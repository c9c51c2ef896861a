"""Expressions for parsing and building strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width comma, enumeration comma, full-width colon, ASCII space and ASCII comma.
PHRASE_SEPARATORS = "，、： ,"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint."""
    return F.when(full_match(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal as a double, ignoring surrounding spaces. ``NaN``, ``1e3`` and ``12+`` return null."""
    trimmed = F.trim(text)
    return F.when(
        full_match(trimmed, "-?[0-9]+([.][0-9]+)?"), trimmed.try_cast("double")
    )


def is_null_or_empty(text: Column) -> Column:
    """Check whether the string is null or empty."""
    return text.isNull() | (text == "")


def join_fields(separator: str, *columns: str) -> Column:
    """Concatenate the columns into an unquoted delimited line, writing nulls as empty fields."""
    return F.concat_ws(
        separator,
        *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns],
    )


def split_phrases(line: Column) -> Column:
    """Split a line of text on phrase separators, keeping empty tokens."""
    return F.split(line, f"[{PHRASE_SEPARATORS}]")


def is_phrase(token: Column) -> Column:
    """Check whether a token exceeds one UTF-8 byte. A single Chinese character does; a single ASCII letter does not."""
    return F.octet_length(token) > 1
