"""End-to-end pipeline that runs the download, convert and load stages under one root path."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wakeline.operators.races import races_by_feed
from wakeline.plans.convert import workbooks_to_bronze
from wakeline.plans.download import download_snapshots
from wakeline.plans.load import DEFAULT_OPTIONS, LoadOptions, incremental_load
from wakeline.sources.web import Site


@dataclass(frozen=True)
class Lake:
    """The standard directory layout under a data lake root."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def catalogue(self) -> str:
        return f"{self.root}/catalogue"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def site_to_silver(
    feeds: DataFrame, root: str, site: Site, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Download, convert and load snapshots into silver. Returns the files loaded.

    Each stage reads the previous stage's stored output, so an interrupted run is safe to retry.
    Failed requests, rejected workbooks and files without a snapshot key are logged in the lake's
    state folder. Each bronze file is assigned to the race of the feed in its file name.
    """
    spark, paths = feeds.sparkSession, Lake(root)
    download_snapshots(feeds, paths.staging, paths.state, site)
    workbooks_to_bronze(spark, paths.staging, paths.bronze, paths.state)
    options = replace(options, bronze_format="csv", races=races_by_feed(feeds))
    return incremental_load(
        spark, paths.bronze, paths.silver, paths.state, options=options
    )
