"""Download sources that make live HTTP requests or replay recorded responses."""

import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.sources.objects import records, run_noop_write
from wakeline.sources.request_log import OK, RequestRecorder

NOT_FOUND = 404

_RESPONSE_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "url": pa.string(),
        "attempt": pa.int32(),
        "status": pa.int32(),
        "body": pa.binary(),
        "error": pa.string(),
    }
)


class Site(Protocol):
    """Interface for a source of HTTP responses."""

    def request(
        self, pending_df: DataFrame, max_attempts: int, recorder: RequestRecorder
    ) -> None:
        """Request each ``url`` until it returns HTTP 200 or reaches ``max_attempts`` in total.

        ``pending_df`` has ``object_key``, ``url`` and ``attempts``, the count from earlier runs.
        Tasks pass each request's key, URL, ``attempt``, ``status``, ``body`` and ``error`` to
        ``recorder``. ``status`` is null if no response was received.
        """


def http_get(url: str, timeout: float) -> tuple[int, bytes | None]:
    """Return the status and body of a GET. Only HTTP(S) is allowed, as URLs come from input data."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not an http or https URL")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as exc:
        return exc.code, None


@dataclass(frozen=True)
class LiveSite:
    """Fetches URLs on the executors in ``max_concurrent`` tasks, each sending requests serially."""

    timeout_seconds: float = 30
    max_concurrent: int = 8
    backoff_seconds: float = 1
    get: Callable[[str, float], tuple[int, bytes | None]] = http_get

    def request(
        self, pending_df: DataFrame, max_attempts: int, recorder: RequestRecorder
    ) -> None:
        def fetch_partition(batches):
            for row in records(batches):
                self._try_url(recorder, max_attempts, **row)
            return iter(())

        requests_df = pending_df.select("object_key", "url", "attempts")
        repartitioned_df = requests_df.repartition(self.max_concurrent, "url")
        run_noop_write(repartitioned_df.mapInArrow(fetch_partition, "url string"))

    def _try_url(
        self,
        recorder: RequestRecorder,
        max_attempts: int,
        object_key: str,
        url: str,
        attempts: int,
    ) -> None:
        for attempt in range(attempts + 1, max_attempts + 1):
            if recorder.is_done(object_key, url, attempt):
                continue
            status = body = error = None
            try:
                status, body = self.get(url, self.timeout_seconds)
            except (OSError, HTTPException, ValueError) as exc:
                error = f"{type(exc).__name__}: {exc}"
            response = (object_key, url, attempt, status, body, error)
            recorder.record(
                pa.record_batch(
                    [[value] for value in response], schema=_RESPONSE_SCHEMA
                )
            )
            if status == OK or attempt == max_attempts:
                return
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))


@dataclass(frozen=True)
class RecordedSite:
    """Replays rows of ``url``, ``attempt``, ``status`` and ``body``. Unmatched requests get 404."""

    responses: DataFrame

    def request(
        self, pending_df: DataFrame, max_attempts: int, recorder: RequestRecorder
    ) -> None:
        def replay_partition(batches):
            for batch in batches:
                recorder.record(batch)
            return iter(())

        run_noop_write(
            self._answers(pending_df, max_attempts).mapInArrow(
                replay_partition, "url string"
            )
        )

    def _answers(self, pending_df: DataFrame, max_attempts: int) -> DataFrame:
        attempt = F.explode(F.sequence(F.col("attempts") + 1, F.lit(max_attempts)))
        status = F.col("status")
        successful_attempt = F.when(status == OK, F.col("attempt"))
        first_success = F.min(successful_attempt).over(Window.partitionBy("url"))
        return (
            pending_df.select("object_key", "url", attempt.alias("attempt"))
            .join(
                self.responses.withColumn("recorded", F.lit(True)),
                ["url", "attempt"],
                "left",
            )
            .withColumn(
                "status", F.when(F.col("recorded"), status).otherwise(NOT_FOUND)
            )
            .withColumn("last_attempt", F.coalesce(first_success, F.lit(max_attempts)))
            .filter("attempt <= last_attempt")
            .withColumn("error", F.when(status.isNull(), "timed out"))
            .select(_RESPONSE_SCHEMA.names)
        )
