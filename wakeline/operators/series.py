"""Deduplicated per-boat time series from silver, which retains replayed files and duplicate boats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import is_valid_position
from wakeline.functions.parsing import finite_or_null
from wakeline.schemas import BOAT_KEY, LINE_KEY, SILVER_TYPES


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Each task deduplicates its own rows before any shuffle, so hot keys add no extra cost.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def _finite_columns(columns: Sequence[str]) -> list[Column | str]:
    return [
        finite_or_null(name).alias(name) if SILVER_TYPES[name] == "float" else name
        for name in columns
    ]


def deduplicate_lines(silver: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of the line key and ``columns``. NaN and infinities become null."""
    return silver.select(*LINE_KEY, *_finite_columns(columns)).distinct()


def reports(silver: DataFrame, *columns: str) -> DataFrame:
    """Return one row per boat and snapshot, with ``columns``. NaN and infinities become null.

    Boats are keyed by race and non-empty sail number. Deduplication keeps the last line of the
    last file.
    """
    keys = [*BOAT_KEY, "file_ts"]
    return latest_per_key(silver.filter("sail != ''"), keys, LINE_KEY).select(
        *keys, *_finite_columns(columns)
    )


def fixes(silver: DataFrame, *columns: str) -> DataFrame:
    """Return one valid position per boat and report time, deduplicated as in :func:`reports`."""
    keys = [*BOAT_KEY, "report_time"]
    valid_rows = silver.filter("sail != '' AND report_time IS NOT NULL").filter(
        is_valid_position()
    )
    return latest_per_key(valid_rows, keys, LINE_KEY).select(
        *keys, "latitude", "longitude", *_finite_columns(columns)
    )
