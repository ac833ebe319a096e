"""Object storage helpers for directories of named files, such as staging and bronze.

Spark writers cannot set output file names, and Spark readers skip empty files and names that
start with a dot or an underscore. Tasks therefore list, read and write these directories through
``pyarrow.fs``. A job lists a directory once, filters the listing, and opens only the selected files.

An object's name is its path relative to the directory. On write, wakeline percent-encodes the few
characters that would hide the file or allow path traversal. A path is decoded only if it exactly
matches this encoding.
"""

import io
import math
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wakeline.runtime import (
    BATCH_BYTES,
    empty_dataframe,
    exists,
    qualify_path,
    small_batches_conf,
)
from wakeline.schemas import schema_ddl

# ``source_file`` is the object name, and ``path`` is its location relative to the listed directory.
LISTING_SCHEMA = (
    "source_file string, path string, size_bytes bigint, modified_at timestamp"
)

_CHUNK_BYTES = 8 << 20

# Target input size per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 256 << 10

_TEMP_FILE_PATTERN = re.compile(r"(\A|/)\.[0-9a-f]{32}\.part\Z")

_UNSAFE_CHARS_PATTERN = re.compile(
    r"""
    [%:\\*?\[\]{}\x00-\x1f]       # has a meaning in paths or patterns
    | (?:\A|(?<=/)) [._/] | /\Z   # hides a file, leads out of the folder or leaves a part empty
    | \. (?=(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\Z)   # changes how Spark reads
    """,
    re.VERBOSE,
)
_EMPTY_NAME = "%"

# Names that are too long for a filesystem are split into subdirectories with this marker.
_MAX_NAME_BYTES = 240
_NAME_SPLIT_MARKER = "%/%"


def _folded(part: str) -> str:
    if len(part.encode()) <= _MAX_NAME_BYTES:
        return part
    suffix_len = _MAX_NAME_BYTES // 4
    return _folded(part[:-suffix_len]) + _NAME_SPLIT_MARKER + part[-suffix_len:]


def encode_name(name: str) -> str:
    """Encode an object name as a safe relative file path."""
    escaped = (
        _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or _EMPTY_NAME
    )
    return "/".join(map(_folded, escaped.split("/")))


def decode_name(path: str) -> str:
    """Reverse :func:`encode_name`. Return ``path`` unchanged if it is not an encoded name."""
    name = "" if path == _EMPTY_NAME else unquote(path.replace(_NAME_SPLIT_MARKER, ""))
    return (
        name
        if name == path or encode_name(name) == path.removesuffix(_NAME_SPLIT_MARKER)
        else path
    )


def _is_valid_path(name: str) -> bool:
    """Return whether ``name`` is a valid relative file path without encoding."""
    parts = name.split("/")
    return "\0" not in name and all(
        0 < len(p.encode()) < 256 and p.strip(".") for p in parts
    )


class ObjectFolder:
    """Executor-side client for a directory of objects, created from its fully qualified URI.

    If ``literal`` is set, a name is encoded only when it is not already a valid path.
    """

    def __init__(self, uri: str, literal: bool = False):
        arrow_uri = re.sub(r"\As3[an]:", "s3:", quote(uri, safe=":/@"))
        self._store, self._root = fs.FileSystem.from_uri(arrow_uri)
        self._literal = literal

    def has(self, name: str) -> bool:
        return self._locate(name).is_file

    def _locate(self, name: str) -> fs.FileInfo:
        """Resolve a name to its file, appending the split marker if the path is a directory."""
        path = encode_name(name)
        if path != name and _is_valid_path(name):
            exists_unencoded = decode_name(name) == name and self._info(name).is_file
            path = name if self._literal or exists_unencoded else path
        info = self._info(path)
        return (
            self._info(path + _NAME_SPLIT_MARKER)
            if info.type == fs.FileType.Directory
            else info
        )

    def _info(self, path: str) -> fs.FileInfo:
        return self._store.get_file_info(f"{self._root}/{path}")

    def entries(self, subdir: str = "", recursive: bool = False) -> Iterator[dict]:
        """Yield ``LISTING_SCHEMA`` rows, skipping temporary files. Directories have a null size."""
        start = f"{self._root}/{subdir}".rstrip("/")
        for entry in self._walk(start, recursive):
            path = entry.path[len(self._root) + 1 :]
            if not _TEMP_FILE_PATTERN.search(path):
                yield {
                    "source_file": decode_name(path),
                    "path": path,
                    "size_bytes": entry.size if entry.is_file else None,
                    # Truncate to milliseconds to match Spark's file stream source.
                    "modified_at": (entry.mtime_ns or 0) // 1_000_000 * 1000,
                }

    def _walk(self, start: str, recursive: bool) -> Iterator[fs.FileInfo]:
        """Yield entries, scanning local directories lazily because Arrow loads a whole listing."""
        if self._store.type_name != "local" or not os.path.isdir(start):
            selector = fs.FileSelector(start, allow_not_found=True, recursive=recursive)
            yield from self._store.get_file_info(selector)
            return
        with os.scandir(start) as children:
            for child in children:
                entry = self._store.get_file_info(child.path)
                if entry.type != fs.FileType.NotFound:
                    yield entry
                if recursive and entry.type == fs.FileType.Directory:
                    yield from self._walk(entry.path, recursive)

    def open(self, path: str) -> pa.NativeFile:
        return self._store.open_input_file(f"{self._root}/{path}")

    def chunks(self, path: str) -> Iterator[bytes]:
        with self.open(path) as source:
            yield from iter(partial(source.read, _CHUNK_BYTES), b"")

    def read(self, path: str, start: int = 0, end: int | None = None) -> bytes:
        """Read a whole file, or the complete lines that begin in byte range ``[start, end)``."""
        with self.open(path) as file:
            if not start and end is None:
                return file.read()
            reader = io.BufferedReader(file, 1 << 16)
            if start:
                reader.seek(start - 1)
                reader.readline()
            remaining = (file.size() if end is None else end) - reader.tell()
            return (
                reader.read(remaining - 1) + reader.readline() if remaining > 0 else b""
            )

    def put(self, name: str, chunks: Iterable[bytes], replace: bool) -> None:
        """Write an object atomically, so readers never see partial content.

        HDFS cannot rename over an existing file, so there the completed temporary file is copied
        into place instead.
        """
        target = self._locate(name)
        if target.is_file and not replace:
            return
        fs_type = self._store.type_name
        chunks = iter(chunks)
        first_chunks = list(islice(chunks, 2))
        if fs_type not in ("local", "hdfs") and len(first_chunks) < 2:
            # Uploads become visible on close, and this one is fully buffered so cannot be truncated.
            self._write(target.path, first_chunks)
            return
        parent = os.path.dirname(target.path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
        self._store.create_dir(parent)
        self._write(temp_path, chain(first_chunks, chunks))
        if target.is_file and fs_type == "hdfs":
            self._write(target.path, self.chunks(temp_path[len(self._root) + 1 :]))
            self._store.delete_file(temp_path)
        elif target.is_file and fs_type == "local":
            self._replace_with_checksum(temp_path, target.path)
        else:
            self._store.move(temp_path, target.path)

    def _replace_with_checksum(self, temp_path: str, path: str) -> None:
        """Replace a local file and update its Hadoop ``.crc`` sidecar file, if it has one.

        The sidecar is truncated during the swap because Hadoop ignores an empty checksum file.
        """
        crc_path = f"{os.path.dirname(path)}/.{os.path.basename(path)}.crc"
        if not self._store.get_file_info(crc_path).is_file:
            self._store.move(temp_path, path)
            return
        with self._store.open_input_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as source:
            crc_fields = [512, *map(zlib.crc32, iter(partial(source.read, 512), b""))]
        self._write(crc_path, [])
        self._store.move(temp_path, path)
        self._write(
            temp_path, [b"crc\0", b"".join(value.to_bytes(4) for value in crc_fields)]
        )
        self._store.move(temp_path, crc_path)

    def _write(self, path: str, chunks: Iterable[bytes]) -> None:
        with self._store.open_output_stream(
            path, compression=None, buffer_size=1 << 16
        ) as out:
            for chunk in chunks:
                out.write(chunk)


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def run_noop_write(df: DataFrame) -> None:
    """Evaluate a DataFrame for its side effects and discard the output."""
    with small_batches_conf(df.sparkSession):
        df.write.format("noop").mode("append").save()


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files as ``LISTING_SCHEMA`` rows, including hidden and empty files.

    Subdirectories are listed in parallel. Each evaluation repeats the listing, so materialize
    the result.
    """
    empty_df = empty_dataframe(spark, LISTING_SCHEMA)
    if not exists(spark, folder):
        return empty_df
    uri = qualify_path(spark, folder)
    schema = to_arrow_schema(empty_df.schema)

    def to_batches(entries):
        return (
            pa.RecordBatch.from_pylist(rows, schema) for rows in batched(entries, 1000)
        )

    def list_top_level(_):
        return to_batches(ObjectFolder(uri).entries())

    def expand_subdirs(batches):
        store = ObjectFolder(uri)
        for batch in batches:
            yield batch.cast(schema)
            for subdir in (
                batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                yield from to_batches(store.entries(subdir, recursive=True))

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, LISTING_SCHEMA
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(expand_subdirs, LISTING_SCHEMA).where(
        "size_bytes IS NOT NULL"
    )


def split_into_byte_ranges(listing_df: DataFrame, split_bytes: int) -> DataFrame:
    """Split each listed file into byte ranges, one row per range with ``start`` and ``end``.

    The last range of a file has a null ``end``. Empty files produce no rows.
    """
    size = F.col("size_bytes")
    next_start = F.col("start") + split_bytes
    return (
        listing_df.where(size > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(split_bytes)))
        )
        .withColumn("end", F.when(next_start < size, next_start))
    )


def read_objects(
    listing_df: DataFrame, folder: str, num_tasks: int | None = None
) -> DataFrame:
    """Add the ``content`` of each ``path`` in a materialized listing, opening only those files.

    Rows with ``start`` and ``end`` get only the lines that begin in that byte range.
    """
    spark = listing_df.sparkSession
    uri = qualify_path(spark, folder)
    split_cols = [
        name for name in ("path", "start", "end") if name in listing_df.columns
    ]

    def read_partition(batches):
        store = ObjectFolder(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for row_num, row in enumerate(batch.select(split_cols).to_pylist(), 1):
                contents.append(store.read(**row))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or row_num == len(batch):
                    rows = batch[row_num - len(contents) : row_num]
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    num_tasks = num_tasks or estimate_read_tasks(
        spark, *listing_df.agg(F.count("*"), F.sum("size_bytes")).first()
    )
    return listing_df.repartition(num_tasks, *split_cols).mapInArrow(
        read_partition, f"{schema_ddl(listing_df)}, content binary"
    )


def estimate_read_tasks(
    spark: SparkSession, num_files: int, total_bytes: int | None
) -> int:
    """Estimate the number of read tasks from the file count and total size."""
    tasks_by_size = math.ceil(
        (num_files * _OPEN_COST_BYTES + (total_bytes or 0)) / _TASK_BYTES
    )
    return max(tasks_by_size, min(num_files, spark.sparkContext.defaultParallelism), 1)


def with_path(scan_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``path`` column to a file scan with each row's input file, relative to ``folder``."""
    depth = len(re.findall("[^/]+", qualify_path(scan_df.sparkSession, folder)))
    relative_uri = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{{depth}}}", ""
    )
    return scan_df.withColumn(
        "path", F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))
    )


def stream_objects(
    spark: SparkSession, folder: str, glob: str = "*", **options: str
) -> DataFrame:
    """Stream listing rows as objects arrive, except those :func:`filter_empty_or_hidden` selects."""

    def decode_names(paths: pa.Array) -> pa.Array:
        return pa.array(map(decode_name, paths.to_pylist()), pa.string())

    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    scan_df = reader.load(
        folder, pathGlobFilter=glob, recursiveFileLookup=True, **options
    )
    return with_path(scan_df, folder).select(
        F.arrow_udf(decode_names, "string")("path").alias("source_file"),
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def filter_empty_or_hidden(listing_df: DataFrame) -> DataFrame:
    """Return only the empty or hidden objects, which Spark's file sources skip."""
    return listing_df.where(
        (F.col("size_bytes") == 0) | F.col("path").rlike(r"(\A|/)[._]")
    )


def with_object_writes(
    chunks_df: DataFrame, folders: Mapping[str, str], content_col: str
) -> DataFrame:
    """Write the text in ``content_col`` of consecutive rows with the same name as one object.

    ``folders`` maps each object name column to its output directory. A row has at most one name,
    and is emitted without its content after the object has overwritten any previous version.
    Writes happen lazily when the result is evaluated, and are idempotent across task retries.
    """
    uris = {
        column: qualify_path(chunks_df.sparkSession, folder)
        for column, folder in folders.items()
    }
    output_schema = chunks_df.drop(content_col).schema
    arrow_schema = to_arrow_schema(output_schema)

    def write_groups(rows: Iterator[dict]) -> Iterator[dict]:
        stores = [ObjectFolder(uri) for uri in uris.values()]
        for names, group in groupby(
            rows, key=lambda row: [row[column] for column in uris]
        ):
            consumed_rows = []
            for store, name in zip(stores, names):
                if name is not None:
                    store.put(
                        name,
                        _iter_content_bytes(group, content_col, consumed_rows),
                        replace=True,
                    )
            yield from chain(consumed_rows, group)

    def write_partition(batches):
        for rows in batched(write_groups(records(batches)), 1000):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return chunks_df.mapInArrow(write_partition, output_schema)


def _iter_content_bytes(
    rows: Iterator[dict], column: str, consumed_rows: list[dict]
) -> Iterator[bytes]:
    for row in rows:
        yield row.pop(column).encode()
        consumed_rows.append(row)


def write_objects(objects: DataFrame, folder: str, *, literal: bool = False) -> None:
    """Write each row's text or binary ``content`` to ``source_file``, skipping existing files."""
    uri = qualify_path(objects.sparkSession, folder)

    def write_partition(batches):
        store = ObjectFolder(uri, literal)
        for row in records(batches):
            store.put(row["source_file"], [row["content"]], replace=False)
        return iter(())

    content_df = objects.selectExpr(
        "source_file", "binary(content) AS content"
    ).dropna()
    run_noop_write(content_df.mapInArrow(write_partition, "source_file string"))


def copy_objects(files_df: DataFrame, source_folder: str, folder: str) -> None:
    """Copy each ``path`` in ``source_folder`` to ``source_file`` in ``folder``."""
    uris = [
        qualify_path(files_df.sparkSession, location)
        for location in (source_folder, folder)
    ]

    def copy_partition(batches):
        source, target = map(ObjectFolder, uris)
        for row in records(batches):
            target.put(row["source_file"], source.chunks(row["path"]), replace=True)
        return iter(())

    run_noop_write(
        files_df.select("source_file", "path").mapInArrow(
            copy_partition, "source_file string"
        )
    )


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write each ``line`` to its ``source_file`` in ``position`` order, skipping existing files.

    Lines are streamed to the output, so a file does not have to fit in a single row.
    """
    uri = qualify_path(lines_df.sparkSession, folder)

    def write_partition(batches):
        store = ObjectFolder(uri)
        for name, group in groupby(records(batches), key=itemgetter("source_file")):
            store.put(
                name, (f"{row['line']}\n".encode() for row in group), replace=False
            )
        return iter(())

    sorted_df = lines_df.repartition("source_file").sortWithinPartitions(
        "source_file", "position"
    )
    run_noop_write(
        sorted_df.select("source_file", "line").mapInArrow(
            write_partition, "source_file string"
        )
    )
