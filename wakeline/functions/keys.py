"""Helpers for snapshot keys and the object names that contain them.

A snapshot key is a wall-clock time formatted as ``yyyyMMdd_HHmmss``, so keys sort chronologically.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.clock import parse_strict_timestamp

KEY_PATTERN = r"\d{8}_\d{6}"

# High-water mark for a race that has never been loaded.
INITIAL_HIGH_WATER_MARK = "00000000_000000"


def snapshot_key(name: Column | str, extension: str = "csv") -> Column:
    """Return the key from the first ``leaderboard_<key>.<extension>`` match in a name, or null."""
    pattern = rf"leaderboard_({KEY_PATTERN})\.{extension}"
    return F.nullif(F.regexp_extract(name, pattern, 1), F.lit(""))


def key_to_day(key: Column | str) -> Column:
    """Extract the ``yyyyMMdd`` part of a snapshot key."""
    return F.substring(key, 1, 8)


def key_to_time(key: Column) -> Column:
    """Parse a snapshot key as a timestamp, returning null for an invalid format, date or time."""
    pattern = r"(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)"
    return parse_strict_timestamp(key, pattern, "$1-$2-$3 $4:$5:$6")


def time_to_key(timestamp: Column) -> Column:
    """Format a whole-second wall-clock timestamp as a snapshot key."""
    return F.translate(timestamp.cast("string"), " -:", "_")


def object_key(url: Column | str) -> Column:
    """Return a download's staging object key: the text after the URL's last slash."""
    return F.substring_index(url, "/", -1)


def bronze_key(workbook: Column | str) -> Column:
    """Derive a workbook's bronze file name by replacing every ``.xlsx`` with ``.csv``."""
    return F.replace(workbook, F.lit(".xlsx"), F.lit(".csv"))


def extract_feed_label(name: Column | str) -> Column:
    """Extract the label shared by a feed's files and URLs: the base name up to ``leaderboard_``."""
    return F.substring_index(object_key(name), "leaderboard_", 1)
