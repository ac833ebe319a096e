"""Test snapshot schedules and the download job. The site and its responses are mocked."""

import hashlib
import io
import urllib.request
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from tests.builders import (
    KEY_A,
    KEY_B,
    file_name,
    read_files_recursively,
    make_df,
    write_files,
)
from tests.compare import assert_rows_equal, to_tuples
from wakeline.operators.manifest import read_manifest, snapshot_timeline
from wakeline.plans.download import download_snapshots
from wakeline.plans.state import StatePaths
from wakeline.sources import url_lists
from wakeline.sources.request_log import RequestLog
from wakeline.sources.web import LiveSite, RecordedSite, http_get

SITE_URL = "https://gale.example/boards"
LAST_KEY = "20241110_220000"
A, B, C, D = (
    file_name(key, "xlsx") for key in (KEY_A, KEY_B, "20241110_180000", LAST_KEY)
)


def feeds(spark, start=KEY_A, end=LAST_KEY, step=None, ids=(1,)):
    feed = {"race_id": 1, "start_key": start, "end_key": end, "step_hours": step}
    template = f"{SITE_URL}/{file_name('{}', 'xlsx')}"
    return make_df(
        spark, "feeds", [{"feed_id": n, "url_template": template, **feed} for n in ids]
    )


def make_flaky_site(call_log: Path) -> LiveSite:
    """Return a site that times out once on B, always 404s on C, and logs to ``call_log``."""
    timeout_file, missing_file = B, C

    def get(url, timeout):
        name = url.rsplit("/", 1)[1]
        is_retry = call_log.exists() and name in call_log.read_text()
        with call_log.open("a") as log:
            log.write(f"{name} {timeout} {TaskContext.get().partitionId()}\n")
        if name == timeout_file and not is_retry:
            raise TimeoutError("timed out")
        return (404, b"not here") if name == missing_file else (200, name.encode())

    return LiveSite(timeout_seconds=7, max_concurrent=2, backoff_seconds=0, get=get)


@pytest.mark.parametrize(
    ("end", "step", "count", "last"),
    [
        ("20250308_070000", None, 708, "20250308_060000"),
        ("20241110_180000", 4, 3, "20241110_180000"),
        ("20251110_100000", 1, 8761, "20251110_100000"),
    ],
)
def test_schedule_includes_end_only_when_aligned_to_step(spark, end, step, count, last):
    keys = to_tuples(
        snapshot_timeline(feeds(spark, end=end, step=step)).select("file_ts")
    )
    assert (len(keys), len(set(keys)), max(keys)) == (count, count, (last,))


@pytest.mark.parametrize("part_bytes", [1, 4, 9, 1000])
def test_url_list_order_is_independent_of_part_size(
    spark, lake, monkeypatch, part_bytes
):
    monkeypatch.setattr(url_lists, "PART_BYTES", part_bytes)
    lists_dir = StatePaths(lake.state).url_lists
    content = "z\r\n\n é\ny\rx\rw\rv\n \nz\na".encode()
    write_files(
        lists_dir, {"feed-1.txt": content, "feed-2.txt": b"", "notes.txt": b"b"}
    )
    parts_df = url_lists.read_url_lists(
        url_lists.scan_url_lists(spark, lists_dir), lists_dir
    )
    assert parts_df.count() == -(-len(content) // part_bytes)
    queue_df = read_manifest(parts_df).orderBy("queue_pos").select("feed_id", "url")
    assert to_tuples(queue_df) == [
        (1, url) for url in ("z", " é", "y", "x", "w", "v", "a")
    ]


def test_logs_failures_and_requests_only_pending_urls_on_restart(spark, lake, tmp_path):
    call_log = tmp_path / "calls"
    write_files(lake.staging, {A: b""})

    def run(**options):
        site = make_flaky_site(call_log)
        return download_snapshots(
            feeds(spark), lake.staging, lake.state, site, **options
        )

    def make_stored_row(name, attempts):
        return (
            name,
            "stored",
            attempts,
            200,
            len(name),
            hashlib.sha256(name.encode()).hexdigest(),
        )

    skipped = (A, "skipped", 0, None, None, None)
    failed = (C, "failed", 3, 404, None, None)
    assert_rows_equal(
        run().drop("url"),
        [skipped, make_stored_row(B, 2), failed, make_stored_row(D, 1)],
    )
    assert read_files_recursively(lake.staging) == {
        A: b"",
        B: B.encode(),
        D: D.encode(),
    }
    log_df = spark.read.parquet(StatePaths(lake.state).requests)
    assert_rows_equal(
        log_df.filter("sha256 IS NULL").select("object_key", "status", "error"),
        [(B, None, "TimeoutError: timed out"), *[(C, 404, None)] * 3],
    )
    calls = [line.split() for line in call_log.read_text().splitlines()]
    assert {timeout for _, timeout, _ in calls} == {"7"}
    assert {partition_id for _, _, partition_id in calls} <= {"0", "1"}

    rerun_df = run(max_attempts=4).filter("outcome != 'skipped'")
    assert_rows_equal(
        rerun_df.select("object_key", "outcome", "attempts"), [(C, "failed", 4)]
    )
    assert [
        line.split()[0] for line in call_log.read_text().splitlines()[len(calls) :]
    ] == [C]


def test_interrupted_run_resumes_without_losing_or_repeating_requests(
    spark, lake, tmp_path
):
    call_log = tmp_path / "calls"
    call_log.touch()

    def make_failing_site(stop_after):
        def get(url, _timeout):
            if len(call_log.read_text().split()) == stop_after:
                raise RuntimeError("stopped")
            with call_log.open("a") as log:
                log.write(f"{url}\n")
            return 503, None

        return LiveSite(max_concurrent=1, backoff_seconds=0, get=get)

    with pytest.raises(Exception, match="stopped"):
        download_snapshots(
            feeds(spark), lake.staging, lake.state, make_failing_site(stop_after=4)
        )
    request_log = RequestLog(spark, StatePaths(lake.state).requests)
    assert request_log.read().count() == 4
    download_snapshots(
        feeds(spark), lake.staging, lake.state, make_failing_site(stop_after=None)
    )
    assert sorted(call_log.read_text().split()) == sorted(
        [f"{SITE_URL}/{name}" for name in (A, B, C, D)] * 3
    )
    assert request_log.read().count() == 12


def test_task_retry_does_not_repeat_requests(spark, lake, tmp_path):
    call_log = tmp_path / "calls"
    keys_df = spark.createDataFrame([(B,), (C,)], "object_key string")
    pending_df = keys_df.selectExpr(
        "object_key", "'w/' || object_key AS url", "0 AS attempts"
    )
    recorder = RequestLog(spark, lake.state).begin_run(lake.staging)
    for _ in range(2):
        make_flaky_site(call_log).request(pending_df, 3, recorder)
    assert sorted(line.split()[0] for line in call_log.read_text().splitlines()) == [
        B,
        B,
        C,
        C,
        C,
    ]


def test_url_lists_are_saved_chronologically_and_never_overwritten(spark, lake):
    lists_dir = StatePaths(lake.state).url_lists
    existing_lists = {"feed-2.txt": b"", "feed-3.txt": b"edited\r\n"}
    write_files(lists_dir, existing_lists)
    empty_site = RecordedSite(make_df(spark, "site_responses", []))
    download_snapshots(
        feeds(spark, ids=(1, 2, 3)), lake.staging, lake.state, empty_site
    )
    expected_list = "".join(f"{SITE_URL}/{name}\n" for name in (A, B, C, D)).encode()
    assert read_files_recursively(lists_dir) == {
        "feed-1.txt": expected_list,
        **existing_lists,
    }


def test_batch_size_limits_run_to_head_of_queue(spark, lake, tmp_path):
    site = make_flaky_site(tmp_path / "calls")
    for _ in range(2):
        status_df = download_snapshots(
            feeds(spark), lake.staging, lake.state, site, batch_size=1
        )
    expected = [(A, "skipped"), (B, "stored"), (C, "pending"), (D, "pending")]
    assert_rows_equal(status_df.select("object_key", "outcome"), expected)


def test_http_get_returns_error_status_and_rejects_non_http_urls(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def urlopen(url, timeout):
        if url.endswith("busy"):
            raise HTTPError(url, 503, "busy", None, None)
        return FakeResponse(b"%d" % timeout)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_get(f"{SITE_URL}/a", 5) == (200, b"5")
    assert http_get(f"{SITE_URL}/busy", 5) == (503, None)
    with pytest.raises(ValueError):
        http_get("file:///some/where", 5)
