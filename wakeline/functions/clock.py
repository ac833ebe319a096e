"""Wall-clock arithmetic on ``timestamp_ntz``, independent of the session time zone.

This module avoids ``date_format``, ``date_trunc`` and ``unix_timestamp`` because they convert
through the session time zone, which shifts timestamps that fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_wall_clock_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch, as a long."""
    seconds = (timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 3600


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add a whole or fractional number of wall-clock hours to a timestamp."""
    return timestamp + hours * F.expr("INTERVAL 1 HOUR")


def to_epoch_hour(timestamp: Column) -> Column:
    """Return wall-clock hours since the Unix epoch, rounded down."""
    return F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the start timestamp of an hour produced by :func:`to_epoch_hour`."""
    return add_hours(F.expr(_EPOCH), epoch_hour)


def parse_strict_timestamp(text: Column, pattern: str, iso_replacement: str) -> Column:
    """Parse a valid timestamp that fully matches ``pattern``, or return null.

    ``iso_replacement`` rearranges the pattern's capture groups into ``yyyy-MM-dd HH:mm:ss``.
    """
    anchored_pattern = rf"\A{pattern}\z"
    iso_text = F.when(
        text.rlike(anchored_pattern),
        F.regexp_replace(text, anchored_pattern, iso_replacement),
    )
    return iso_text.try_cast("timestamp_ntz")
