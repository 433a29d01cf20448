"""Reading legacy text: ids and timestamps, as column expressions.

Legacy rows hold ids and timestamps as free text.  An id is valid when,
ignoring case, it is 32 hex digits grouped 8-4-4-4-12 with nothing around
it; it is kept lower-cased.  A timestamp is a real calendar date
``YYYY-MM-DD`` (year 1 or later), optionally followed by a space or ``T`` and
``HH:MM:SS`` with up to six fraction digits, optionally ending in ``Z`` or
``+00``; it is read as UTC.  Anything else reads as NULL, so ANSI casts never
fail a job on bad text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
TIMESTAMP_TEXT = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
                  r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?(?:Z|\+00)?\z")


def parse_uuid(col: Column) -> Column:
    """Lower-cased canonical id text, or NULL when the text is not a UUID."""
    return F.when(col.rlike(UUID_TEXT), F.lower(col))


def parse_timestamp(col: Column) -> Column:
    """The UTC timestamp a text denotes, or NULL when it is not valid."""
    def part(i: int) -> Column:
        return F.regexp_extract(col, TIMESTAMP_TEXT, i)

    matched = col.rlike(TIMESTAMP_TEXT)
    year, month, day = part(1).cast("int"), part(2).cast("int"), part(3).cast("int")
    has_time = part(4) != ""
    hour = F.when(has_time, part(4).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, part(6).cast("int")).otherwise(F.lit(0))
    fraction = F.rpad(part(7), 6, "0")
    seconds = F.concat_ws(".", second.cast("string"), fraction).cast("decimal(8,6)")
    in_range = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(matched & in_range,
                  F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC")))


def bad_text(raw: Column, parsed: Column) -> Column:
    """The text is present but does not read as a value."""
    return raw.isNotNull() & parsed.isNull()
