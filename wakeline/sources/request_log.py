"""Durable request log that survives interrupted downloads.

As soon as a response arrives, the task stages its body and records the request in a per-run
write-ahead log (WAL) directory. The WAL is appended to the main log in one batch when the run
ends or, failing that, when the next run starts.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wakeline.runtime import (
    children,
    exists,
    make_folder,
    small_files_conf,
    qualify_path,
)
from wakeline.sources.journal import append, append_new, read_journal
from wakeline.sources.objects import ObjectFolder

OK = 200

REQUEST_LOG_SCHEMA = (
    "object_key string, url string, attempt int, status int, error string, "
    "size_bytes bigint, sha256 string"
)


@dataclass(frozen=True)
class RequestRecorder:
    """Executor-side writer of response bodies to ``staging`` and WAL entries to ``notes`` (URIs)."""

    staging: str
    notes: str

    def is_done(self, object_key: str, url: str, attempt: int) -> bool:
        """Return whether the object is staged or an earlier task attempt made this request."""
        is_staged = ObjectFolder(self.staging).has(object_key)
        return is_staged or ObjectFolder(self.notes).has(
            _log_file_name([(url, attempt)])
        )

    def record(self, responses: pa.RecordBatch) -> None:
        """Stage HTTP 200 response bodies without overwriting, then write the requests to the WAL."""
        staging = ObjectFolder(self.staging)
        rows = responses.to_pylist()
        bodies = [(row["body"] or b"") if row["status"] == OK else None for row in rows]
        for row, body in zip(rows, bodies):
            if body is not None:
                staging.put(row["object_key"], [body], replace=False)
        sizes = [None if body is None else len(body) for body in bodies]
        digests = [
            None if body is None else hashlib.sha256(body).hexdigest()
            for body in bodies
        ]
        entries = (
            pa.table(responses.drop_columns("body"))
            .append_column("size_bytes", pa.array(sizes, pa.int64()))
            .append_column("sha256", pa.array(digests, pa.string()))
        )
        pq.write_table(entries, buffer := pa.BufferOutputStream())
        file_name = _log_file_name([(row["url"], row["attempt"]) for row in rows])
        ObjectFolder(self.notes).put(file_name, [buffer.getvalue()], replace=False)


def _log_file_name(requests: list[tuple[str, int]]) -> str:
    return f"{hashlib.sha256(repr(sorted(requests)).encode()).hexdigest()}.parquet"


@dataclass(frozen=True)
class RequestLog:
    """Append-only Parquet log with ``REQUEST_LOG_SCHEMA``. Concurrent runs are not supported."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return all completed requests, including those from interrupted runs."""
        self._take_in_notes()
        return read_journal(self.spark, self.path, REQUEST_LOG_SCHEMA)

    def begin_run(self, staging: str) -> RequestRecorder:
        self._take_in_notes()
        wal_path = self._notes(self._last_run() + 1)
        return RequestRecorder(
            qualify_path(self.spark, staging), qualify_path(self.spark, wal_path)
        )

    def _take_in_notes(self) -> None:
        wal_path = self._notes(self._last_run())
        if not exists(self.spark, wal_path) or exists(
            self.spark, f"{wal_path}/_logged"
        ):
            return
        # Deduplication is needed only if an earlier append of this WAL was interrupted.
        append_fn = append_new if exists(self.spark, f"{wal_path}/_logging") else append
        make_folder(self.spark, f"{wal_path}/_logging")
        with small_files_conf(self.spark):
            append_fn(read_journal(self.spark, wal_path, REQUEST_LOG_SCHEMA), self.path)
        make_folder(self.spark, f"{wal_path}/_logged")

    def _last_run(self) -> int:
        return max(map(int, children(self.spark, f"{self.path}/_runs")), default=0)

    def _notes(self, run_id: int) -> str:
        return f"{self.path}/_runs/{run_id}"
