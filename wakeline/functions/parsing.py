"""Parsing of leaderboard cell text into numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.clock import parse_strict_timestamp

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"


def parse_coordinate(text: Column | str) -> Column:
    """Parse a coordinate such as ``33°30.00'S`` to signed decimal degrees, or NaN if malformed.

    Seconds are ignored and the range is not checked. Only an upper-case ``S`` or ``W`` that ends
    the minutes part makes the value negative. Each step is rounded to a 32-bit float.
    """
    degrees = F.regexp_extract(
        text, rf"\A *({_DECIMAL_PATTERN}(?:[eE][+-]?\d+)?) *°", 1
    ).try_cast("float")
    minutes = F.regexp_extract(text, r"\A[^°]*°([\d.]+)", 1).try_cast("float")
    sign = F.when(F.regexp_like(text, F.lit(r"\A[^°]*°[^°]*+(?<=[SW])")), -1).otherwise(
        1
    )
    value = (degrees + (minutes / 60).cast("float")) * sign.cast("float")
    return F.coalesce(value, F.lit(float("nan")).cast("float"))


def parse_heading(text: Column | str) -> Column:
    """Parse a heading such as ``245.7°`` to whole degrees, truncating toward zero.

    Return null if the value is not a decimal number.
    """
    numeric_text = F.replace(text, F.lit("°"))
    integer_part = F.regexp_extract(
        numeric_text, r"\A *([+-]?\d++)(?:\.\d*+)? *\z", 1
    ).try_cast("int")
    return F.coalesce(
        integer_part, F.when(numeric_text.rlike(r"\A *[+-]?\.\d++ *\z"), 0)
    )


def parse_measure(text: Column | str) -> Column:
    """Parse a speed or distance such as ``12.5 kts`` to a float, or null if no number remains.

    Only digits and dots are kept, matching the published series. Signs and commas are dropped, so
    ``-1.2 kts`` becomes 1.2 and ``1,5 kts`` becomes 15.
    """
    return F.regexp_replace(text, r"[^0-9.]+", "").try_cast("float")


def parse_time_of_day(text: Column | str) -> Column:
    """Return the valid, zero-padded ``HH:mm`` prefix of a cell such as ``14:30 FR``, or null."""
    return F.regexp_substr(text, F.lit(r"\A(?:[01]\d|2[0-3]):[0-5]\d"))


def report_time(date_part: Column | str, time_text: Column | str) -> Column:
    """Combine the file's ``yyyyMMdd`` date with the row's time of day.

    No time zone conversion or date rollover is applied.
    """
    year, month, day = (
        F.substring(date_part, start, length)
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    iso_text = F.concat(
        year,
        F.lit("-"),
        month,
        F.lit("-"),
        day,
        F.lit(" "),
        parse_time_of_day(time_text),
    )
    return F.when(year != "0000", iso_text).try_cast("timestamp_ntz")


def arrival_time(text: Column) -> Column:
    """Parse the ``dd/MM/yyyy HH:mm:ss`` prefix of a finisher's arrival cell, or return null."""
    pattern = r"(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d:[0-5]\d)(?s:.*)"
    return parse_strict_timestamp(text, pattern, "$3-$2-$1 $4")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))
