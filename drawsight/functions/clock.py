"""Date and time expressions. Timestamps are timezone-naive and independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from drawsight.functions.text import full_match

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(timestamp.cast("string"), 1, 19)


def extract_date_string(timestamp_text: Column) -> Column:
    """Extract the ``yyyy-MM-dd`` part of a timestamp string."""
    return F.substring(timestamp_text, 1, 10)


def in_date_range(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether a date or ISO date string is between ``start`` and ``end``, inclusive. Either bound may be None."""
    after_start = day >= start.isoformat() if start else F.lit(True)
    return after_start & (day <= end.isoformat()) if end else after_start


def parse_stamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Return null for other formats and invalid dates such as 30 February."""
    return F.when(full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_millis(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1000).cast("bigint")


def epoch_millis(timestamp: Column) -> Column:
    """Return milliseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return elapsed_millis(timestamp_ntz_literal(_EPOCH), timestamp)


def day_part(time_text: Column) -> Column:
    """Bucket a time string by hour into ``00-07``, ``08-15`` or ``other``; null unless it starts with two digits."""
    hour = F.substring(time_text, 1, 2)
    bucket = F.when(hour < "08", "00-07").when(hour < "16", "08-15").otherwise("other")
    return F.when(full_match(hour, "[0-9]{2}"), bucket)
