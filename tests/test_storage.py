"""Tests for object storage, upsert tables and scratch space."""

import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.builders import read_files_recursively, write_files
from tests.compare import assert_rows_equal
from wakeline.runtime import (
    CHECKPOINT_SETTING,
    exists,
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
    settings,
)
from wakeline.sources import keyed
from wakeline.sources.bronze import write_bronze
from wakeline.sources.keyed import ParquetUpsertTable
from wakeline.sources.objects import (
    ObjectFolder,
    decode_name,
    encode_name,
    list_objects,
    read_objects,
    records,
    write_objects,
)


@example_settings(database=None)
@given(st.text() | st.text("./_%a") | st.text("._%😀", min_size=200))
def test_any_name_encodes_to_non_hidden_path_inside_folder(name):
    path = encode_name(name)
    assert decode_name(path) == name
    assert all(
        0 < len(part.encode()) < 256 and part[0] not in "._" for part in path.split("/")
    )


def test_object_names_and_content_round_trip(spark, lake):
    names = (
        "a (1).csv",
        "x/y/z",
        "../out",
        "/abs",
        "_SUCCESS",
        "",
        "5%2B+ é",
        "a:b*",
        "c.gz",
    )
    names += ("d/", "._%海" * 150)
    objects = [(name, f"<{name}>".encode()) for name in names]
    empty_objects = [("_nil", b""), ("x/nil", b"")]
    objects_df = spark.createDataFrame(
        objects + empty_objects, "source_file string, content binary"
    )
    write_objects(objects_df, lake.staging)

    actual_df = read_objects(
        materialize(list_objects(spark, lake.staging)), lake.staging
    )
    expected = [
        (name, len(content), content) for name, content in objects + empty_objects
    ]
    assert_rows_equal(actual_df.drop("path", "modified_at"), expected)
    folder = ObjectFolder(f"file:{lake.staging}")
    assert all(folder.has(name) and not folder.has(f"{name}?") for name, *_ in expected)
    assert not folder.has("x")
    assert all(
        name.startswith("staging/") for name in read_files_recursively(lake.root)
    )


@pytest.mark.parametrize(
    "write, column", [(write_objects, "content"), (write_bronze, "csv")]
)
def test_write_task_limits_files_held_in_memory(
    spark, tmp_path, monkeypatch, write, column
):
    def iter_records_with_batch_limit(batches):
        for batch in batches:
            if len(batch) > 20:
                raise MemoryError(f"{len(batch)} files are held at once")
            yield from records([batch])

    monkeypatch.setattr(
        "wakeline.sources.objects.records", iter_records_with_batch_limit
    )
    files_df = spark.range(100, numPartitions=1).selectExpr(
        "id || '.csv' AS source_file",
        "id || '.csv' AS bronze_key",
        f"repeat('x', IF(id = 50, 3000000, 100000)) AS {column}",
    )
    write(files_df, str(tmp_path))
    sizes = {
        name: len(content) for name, content in read_files_recursively(tmp_path).items()
    }
    assert sizes == {f"{number}.csv": 100_000 for number in range(100)} | {
        "50.csv": 3_000_000
    }


def test_large_listing_uses_bounded_memory(tmp_path):
    write_files(
        tmp_path, {f"{prefix}{n}": b"x" for prefix in ("", "a/b/") for n in range(4000)}
    )
    (tmp_path / "dangling").symlink_to("nowhere")
    folder = ObjectFolder(f"file:{tmp_path}")
    assert not list(folder.entries("absent"))
    tracemalloc.start()
    try:
        entry_count = sum(1 for _ in folder.entries(recursive=True))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert entry_count == 8002 and peak_bytes < 100_000


def test_object_can_share_name_with_subfolder(spark, tmp_path):
    folder = ObjectFolder(f"file:{tmp_path}")
    for name in ("resent/a", "resent"):
        assert not folder.has(name)
        folder.put(name, [b"x"], replace=False)
        assert folder.has(name)
    names_df = list_objects(spark, str(tmp_path)).select("source_file")
    assert_rows_equal(names_df, [("resent",), ("resent/a",)])


def test_failed_write_preserves_existing_object(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("executor lost")

    folder = ObjectFolder(f"file:{tmp_path}")
    folder.put("a", [b"whole"], replace=True)
    with pytest.raises(OSError):
        folder.put("a", yield_chunk_then_fail(), replace=True)
    folder.put("a", [b"not asked to replace"], replace=False)
    assert [(entry["path"], entry["size_bytes"]) for entry in folder.entries()] == [
        ("a", 5)
    ]


@pytest.fixture
def table(spark, lake):
    return ParquetUpsertTable(spark, lake.gold, "k int, v string", ["k"])


def values(spark, rows_sql):
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS t(k, v)")


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "CHANGES_PER_COPY", 2)
    for rows_sql in (
        "(1, 'a'), (1, 'b'), (2, 'c')",
        "(1, 'd')",
        "(3, 'e'), (3, 'f')",
        "(2, 'g')",
    ):
        table.upsert(values(spark, rows_sql))
    assert_rows_equal(table.read(), [(1, "d"), (2, "g"), (3, "e"), (3, "f")])
    assert table.revision() == 3
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_upsert_table_read_skips_listing_old_revision_folders(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "CHANGES_PER_COPY", 2)
    for key, revision in enumerate((0, 1000, 2999, 3000)):
        table.upsert(values(spark, f"({key}, 'a')"), revision)
    listed_folders = []
    original_children = keyed.children

    def children_spy(spark, folder):
        listed_folders.append(Path(folder).name)
        return original_children(spark, folder)

    monkeypatch.setattr(keyed, "children", children_spy)
    assert_rows_equal(table.read(), [(key, "a") for key in range(4)])
    assert listed_folders[1:] == ["shelf-000003", "shelf-000002"]
    assert table.revision() == 3000


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(values(spark, "(1, 'a')"))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr(
                "1 AS k", "IF(id < 8, 'b', raise_error('x')) AS v"
            )
        )
    write_files(table.path, {"000000001-changes-0/part-0.parquet": b"cut off"})
    assert_rows_equal(table.read(), [(1, "a")])


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {CHECKPOINT_SETTING: tmp_path}
    ):
        materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope(spark) as retain:
        inner_dir = create_scratch_folder(spark)
        result_df = retain(spark.range(3))
    assert (
        exists(spark, outer_dir)
        and not exists(spark, inner_dir)
        and result_df.count() == 3
    )
    files = result_df.inputFiles()
    release(result_df)
    assert not any(exists(spark, file) for file in files)


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
