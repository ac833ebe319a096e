"""Select the bronze files to load, from either a CSV folder or a bronze table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.keys import snapshot_key
from wakeline.operators.races import RaceLookup
from wakeline.operators.spans import filter_to_increment_range
from wakeline.operators.waterlines import Watermark, with_watermark
from wakeline.runtime import materialize, spread
from wakeline.sources.bronze import read_records


@dataclass(frozen=True)
class Increment:
    """The files selected for a load, and a function to read them.

    Attributes:
        files: the selected files, with ``source_file``, ``race_id``, ``file_ts`` and a ``stamp``
            that changes with each new version of a file.
        strays: files that cannot be loaded because their name has no snapshot key.
        read: returns only the bronze rows of the given subset of ``files``.
    """

    files: DataFrame
    strays: DataFrame
    read: Callable[[DataFrame], DataFrame]


def from_table(
    bronze_rows: DataFrame, watermark: Watermark, predicate: Column
) -> Increment:
    """Select the files in a bronze table that satisfy the watermark ``predicate``.

    Selection reads only three narrow columns. The row scan is then pruned to the files' ranges
    of race, name and arrival time, and of ``file_ts`` if the table is partitioned by it.
    """
    file_key = ["source_file", "race_id"]
    listing = bronze_rows.groupBy(file_key).agg(
        F.array(F.min("modified_at"), F.max("modified_at")).alias("arrivals"),
        F.xxhash64(F.count("*"), F.max("modified_at")).alias("stamp"),
    )
    range_columns = [
        name
        for name in (*file_key, "modified_at", "file_ts")
        if name in bronze_rows.columns
    ]

    def read_rows(files: DataFrame) -> DataFrame:
        scan = filter_to_increment_range(
            bronze_rows,
            files.withColumn("modified_at", F.explode("arrivals")),
            *range_columns
        )
        return spread(scan.drop("file_ts")).join(
            files.select(*file_key, "file_ts"), file_key
        )

    return _select_increment(listing, watermark, predicate, read_rows)


def from_files(
    listing: DataFrame,
    folder: str,
    race_lookup: RaceLookup,
    watermark: Watermark,
    predicate: Column,
) -> Increment:
    """Select by file name the CSV files in ``listing`` that satisfy the watermark ``predicate``."""
    versioned = race_lookup(listing).withColumn(
        "stamp", F.xxhash64("size_bytes", "modified_at")
    )
    return _select_increment(
        versioned, watermark, predicate, lambda files: read_records(files, folder)
    )


def _select_increment(
    listing: DataFrame,
    watermark: Watermark,
    predicate: Column,
    read_rows: Callable[[DataFrame], DataFrame],
) -> Increment:
    keyed = listing.withColumn("file_ts", snapshot_key("source_file"))
    catalog = materialize(with_watermark(keyed, watermark))
    invalid_files = catalog.filter("file_ts IS NULL").select("source_file")
    return Increment(
        catalog.filter(predicate).drop("waterline"), invalid_files, read_rows
    )
