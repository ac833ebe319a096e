"""Lookups that map bronze files to races, since file contents do not identify the race."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.keys import extract_feed_label
from wakeline.operators.groups import join_salted

# Fallback race ID for files with no match in the lookup.
DEFAULT_RACE = 0

# Adds race_id to a DataFrame of source_file names.
RaceLookup = Callable[[DataFrame], DataFrame]


def single_race(files: DataFrame) -> DataFrame:
    """Assign the default race to every file, for a lake with one race and thus one watermark."""
    return files.withColumn("race_id", F.lit(DEFAULT_RACE).cast("long"))


def races_by_name(catalog: DataFrame) -> RaceLookup:
    """Build a ``race_id`` lookup from a catalog with one row per ``source_file``."""
    race_mapping = catalog.select("source_file", "race_id")
    return lambda files: files.join(race_mapping, "source_file", "left").fillna(
        {"race_id": DEFAULT_RACE}
    )


def races_by_feed(feeds: DataFrame) -> RaceLookup:
    """Build a ``race_id`` lookup that matches files to feeds by the label in the file name."""
    feeds_by_label = feeds.groupBy(extract_feed_label("url_template").alias("label"))
    race_mapping = feeds_by_label.agg(F.min("race_id").alias("race_id"))

    def with_race_id(files: DataFrame) -> DataFrame:
        labelled = files.withColumn("label", extract_feed_label("source_file"))
        joined = join_salted(labelled, race_mapping, ["label"], "source_file", "left")
        return joined.drop("label").fillna({"race_id": DEFAULT_RACE})

    return with_race_id
