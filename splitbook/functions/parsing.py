"""Parsing of the app's text fields into typed values.

The app stores every time as text. Three shapes occur:

* entry and activity times, clock then date: ``9:05 AM - 2/9/24``;
* plain dates: ``2/9/24``;
* signup times, date then clock: ``2/9/24 9:05 AM``.

Two-digit years mean 20yy; any other shape (four-digit years, impossible dates
such as ``31/2/24``, empty text) parses to NULL rather than raising, so ANSI
mode can stay on. All parsed times are wall-clock ``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text formats of the app, as Spark datetime patterns.
ENTRY_TIME_FORMAT = "h:mm a - d/M/yy"
DATE_FORMAT = "d/M/yy"
SIGNUP_FORMAT = "d/M/yy h:mm a"

# An edit time is a full clock-and-date only when it contains this shape
# (upper-case AM/PM); any other text is read as a bare date at midnight.
CLOCK_AND_DATE_SHAPE = r"\d{1,2}:\d{2} [AP]M - \d{1,2}/\d{1,2}/\d{2}"


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    tz = (spark.conf.get("spark.sql.session.timeZone") or "").upper()
    return tz in ("UTC", "GMT", "Z", "ETC/UTC", "+00:00")


def parse_wall_clock(text: Column, fmt: str) -> Column:
    """Parse ``text`` with ``fmt`` into a wall-clock ``timestamp_ntz``; NULL when it fails.

    In a UTC session the zoned parse is the wall clock itself, so one parse and
    a cast suffice. In any other zone a zoned parse would move times that fall in
    a daylight-saving gap, so the tolerant parse only guards a direct parse to
    ``timestamp_ntz``.
    """
    fmt_col = F.lit(fmt)
    zoned = F.try_to_timestamp(text, fmt_col)
    if _session_is_utc():
        return zoned.cast("timestamp_ntz")
    return F.when(zoned.isNotNull(), F.to_timestamp_ntz(text, fmt_col))


def parse_entry_time(text: Column) -> Column:
    """``h:mm AM - d/M/yy`` (am/pm in any case) as ``timestamp_ntz``."""
    return parse_wall_clock(text, ENTRY_TIME_FORMAT)


def parse_signup_time(text: Column) -> Column:
    """``d/M/yy h:mm AM`` as ``timestamp_ntz``."""
    return parse_wall_clock(text, SIGNUP_FORMAT)


def parse_day(text: Column) -> Column:
    """``d/M/yy`` as a date."""
    return F.try_to_date(text, DATE_FORMAT)


def parse_edit_time(text: Column) -> Column:
    """Last-edit time: a clock-and-date when the text has that shape, else a date at midnight."""
    at = F.when(text.rlike(CLOCK_AND_DATE_SHAPE), parse_entry_time(text)).otherwise(
        parse_wall_clock(F.concat(text, F.lit(" 12:00 AM")), SIGNUP_FORMAT)
    )
    # Most entries were never edited, and a text that fails to parse costs far more than one that succeeds.
    return F.when(text != "", at)


def parse_price(text: Column) -> Column:
    """Typed price: the text as a number rounded half up to cents; NULL for non-numbers."""
    return F.trim(text).try_cast("decimal(10,2)")


def parse_flag(text: Column) -> Column:
    """Bronze flag text to boolean: ``'True'`` is true, ``''`` NULL, other text cast if possible."""
    return (
        F.when(text == "True", F.lit(True))
        .when(text == "", F.lit(None).cast("boolean"))
        .otherwise(text.try_cast("boolean"))
    )


def parse_admin(text: Column) -> Column:
    """Bronze admin text to boolean: ``''`` is false, ``'True'`` true, anything else NULL."""
    return (
        F.when(text == "", F.lit(False))
        .when(text == "True", F.lit(True))
        .otherwise(F.lit(None).cast("boolean"))
    )
