"""Gold tables that support upserts by key."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.runtime import children, empty_dataframe, exists

# Compact into a full snapshot after this many deltas, to limit read amplification.
CHANGES_PER_COPY = 12

# Revisions per "shelf-*" folder. Grouping them lets a read list only the latest revisions.
REVISIONS_PER_SHELF = 1000


@dataclass(frozen=True)
class ParquetUpsertTable:
    """A merge-on-read table backed by plain Parquet.

    Each upsert writes the changed rows to a new subfolder and is committed once Spark writes the
    ``_SUCCESS`` marker. Upserts are therefore atomic, with a cost proportional to the rows changed.
    A key may have several rows, which are replaced together. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def revision(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        folders = self._live_folders()
        return int(folders[-1].split("/")[-1].split("-")[0]) if folders else -1

    def read(self) -> DataFrame:
        """Return the rows from the latest revision of each key."""
        dfs = [self._read(folder) for folder in self._live_folders()]
        if len(dfs) < 2:
            return dfs[0] if dfs else empty_dataframe(self.spark, self.schema)
        versioned_dfs = [
            df.withColumn("_layer", F.lit(idx)) for idx, df in enumerate(dfs)
        ]
        deltas_by_key = reduce(DataFrame.union, versioned_dfs[1:]).groupBy(*self.key)
        return (
            reduce(DataFrame.union, versioned_dfs)
            .join(
                deltas_by_key.agg(F.max("_layer").alias("_newest")),
                list(self.key),
                "left",
            )
            .filter("_layer = coalesce(_newest, 0)")
            .select(dfs[0].columns)
        )

    def upsert(self, df: DataFrame, revision: int | None = None) -> DataFrame:
        """Insert or replace the rows for every key in ``df``, and return the rows as written.

        Streaming jobs pass their batch ID as ``revision`` to track which batches are committed.
        """
        new_revision = self.revision() + 1 if revision is None else revision
        folder = self._write(df, new_revision, "changes")
        if len(self._live_folders()) > CHANGES_PER_COPY:
            self._write(self.read(), new_revision, "full")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def _write(self, df: DataFrame, revision: int, kind: str) -> str:
        prefix = f"shelf-{revision // REVISIONS_PER_SHELF:06d}"
        folder = f"{prefix}/{revision:09d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{folder}")
        return folder

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")

    def _live_folders(self) -> list[str]:
        """List the folders of the latest full snapshot and later committed deltas, oldest first."""
        folders = []
        for folder in self._newest_first():
            if exists(self.spark, f"{self.path}/{folder}/_SUCCESS"):
                folders.insert(0, folder)
                if "-full-" in folder:
                    break
        return folders

    def _newest_first(self, prefix: str = "") -> Iterator[str]:
        """Yield top-level and nested revision folders, newest first, listing ``shelf-*`` lazily."""
        for name in reversed(children(self.spark, f"{self.path}/{prefix}")):
            if name.startswith("shelf-"):
                yield from self._newest_first(f"{prefix}{name}/")
            elif name[0].isdigit():
                yield prefix + name
