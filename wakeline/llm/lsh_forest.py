"""An LSH forest (Bawa, Condie and Ganesan, 2005) stored as sorted tables.

Each tree is the documents sorted by one slice of their MinHash signature, so a subtree is a run
of rows with a common prefix. Trees are range-partitioned, so a large cluster of near-duplicates
is split across tasks like any other rows, and no bucket is ever collected in one place.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.shingles import minhash_signature, shingle_sets
from wakeline.llm.words import (
    binary_to_matrix,
    matrix_to_binary,
    combine_hashes,
    slice_batches,
)
from wakeline.operators.components import union_sets
from wakeline.runtime import materialize

_SCAN_SCHEMA = "prefix binary, sketch binary, doc_id long, neighbour long, depth int"

# Drop pairs whose sketch agreement is this many standard deviations below that expected of a match.
_SKETCH_DEVIATIONS = 5


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters.

    A document's *region* is its shallowest subtree, at ``min_depth`` or deeper, in which at most
    ``region_size`` documents follow it. Sparse parts of a tree are thus searched at ``min_depth``
    and dense parts deeper. Its candidates are that region and its longest-common-prefix neighbour,
    which keeps a subtree connected even when it is too large for any region.

    With the defaults, the false negative rate across all trees is about 7 in a million for two
    documents with similarity 0.85 in a sparse part.
    """

    trees: int = 16
    min_depth: int = 4
    max_depth: int = 16
    region_size: int = 32
    shingle_words: int = 5
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.trees * self.max_depth


def compute_signatures(documents: DataFrame, forest: LshForest) -> DataFrame:
    """Compute each document's ``n_shingles``, shingle set ``digest``, ``signature`` and ``sketch``.

    The signature stores one byte of each MinHash value, and the sketch stores one other bit.
    """
    rng = np.random.default_rng(forest.seed)
    multipliers = rng.integers(1 << 32, size=forest.hashes, dtype=np.uint32) | 1

    def hash_partition(batches):
        for batch in slice_batches(batches):
            doc_shingles = list(shingle_sets(batch["text"], forest.shingle_words))
            minhashes = np.array(
                [minhash_signature(shingles, multipliers) for shingles in doc_shingles],
                np.uint64,
            )
            mixed_hashes = combine_hashes(minhashes, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in doc_shingles],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles
                    ],
                    "signature": matrix_to_binary(mixed_hashes.astype(np.uint8)),
                    "sketch": matrix_to_binary(
                        np.packbits(mixed_hashes >> 63 == 1, axis=1)
                    ),
                }
            )

    schema = (
        "doc_id long, n_shingles long, digest binary, signature binary, sketch binary"
    )
    return documents.select("doc_id", "text").mapInArrow(hash_partition, schema)


def find_candidate_edges(
    signatures: DataFrame, forest: LshForest, similarity: float
) -> DataFrame:
    """Return (``doc_id``, ``neighbour``) edges with the same connectivity as all candidate pairs.

    A document gets about one edge per tree in which it has a candidate. ``depth`` is the length of
    its longest common prefix in that tree.
    """
    tree_prefixes = [
        F.concat(
            F.lit(bytes([tree])), F.substring("signature", start + 1, forest.max_depth)
        )
        for tree, start in enumerate(range(0, forest.hashes, forest.max_depth))
    ]
    sort_cols = ["prefix", "doc_id"]
    entries = signatures.select(
        F.explode(F.array(tree_prefixes)).alias("prefix"), "sketch", "doc_id"
    )

    def scan_partition(batches):
        return _scan_sorted_entries(batches, forest, similarity)

    sorted_entries = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    scanned = materialize(sorted_entries.mapInArrow(scan_partition, _SCAN_SCHEMA))
    # Rescan the few rows at both ends of each partition to find pairs that span a boundary.
    boundary_rows = scanned.filter("neighbour IS NULL").select(entries.columns)
    sorted_boundaries = boundary_rows.repartition(
        F.substring("prefix", 1, 2)
    ).sortWithinPartitions(*sort_cols)
    edges = scanned.union(
        sorted_boundaries.mapInArrow(scan_partition, _SCAN_SCHEMA)
    ).filter("neighbour IS NOT NULL")
    return edges.select("doc_id", "neighbour", "depth")


def _scan_sorted_entries(
    batches: Iterator[pa.RecordBatch], forest: LshForest, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within a sorted partition, followed by the boundary rows at both ends."""
    lookahead = forest.region_size + 1
    head = tail = None
    n_rows = 0
    for batch in filter(len, batches):
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        head = rows[:lookahead] if n_rows < lookahead else head
        tail = rows[-lookahead:]
        n_rows = n_rows + len(batch)
        yield _build_edge_batch(rows, forest, similarity)
    if n_rows:
        boundary_rows = pa.concat_batches(
            [head, tail[max(0, len(head) + len(tail) - n_rows) :]]
        )
        boundary_rows = boundary_rows.append_column(
            "neighbour", pa.nulls(len(boundary_rows), pa.int64())
        )
        yield boundary_rows.append_column(
            "depth", pa.nulls(len(boundary_rows), pa.int32())
        )


def _build_edge_batch(
    rows: pa.RecordBatch, forest: LshForest, similarity: float
) -> pa.RecordBatch:
    prefix = binary_to_matrix(rows["prefix"], np.uint8)
    sketch = binary_to_matrix(rows["sketch"], np.uint8)
    # The first byte is the tree ID, so the longest common prefix (LCP) across trees is -1.
    next_lcp = (
        np.logical_and.accumulate(prefix[1:] == prefix[:-1], axis=1).sum(axis=1) - 1
    )
    next_lcp = np.append(next_lcp, [-1] * (forest.region_size + 1)).astype(np.int16)
    windows = np.lib.stride_tricks.sliding_window_view(next_lcp, forest.region_size + 1)
    pair_lcp = np.minimum.accumulate(windows, axis=1)

    region_depth = np.maximum(pair_lcp[:, -1] + 1, forest.min_depth)
    is_candidate = pair_lcp >= region_depth[:, None]
    is_candidate[:, 0] = pair_lcp[:, 0] >= forest.min_depth
    left, offset = np.nonzero(is_candidate)
    right = left + offset + 1

    hamming_dist = np.bitwise_count(sketch[left] ^ sketch[right]).sum(axis=1)
    expected_dist = forest.hashes * (1 - similarity) / 2
    is_similar = hamming_dist <= expected_dist + _SKETCH_DEVIATIONS * math.sqrt(
        expected_dist * (1 + similarity) / 2
    )
    left, right = left[is_similar], right[is_similar]
    roots = union_sets(np.arange(len(rows)), left, right)
    matched = np.union1d(left, right)
    doc_ids = np.asarray(rows["doc_id"])
    return pa.record_batch(
        {
            "prefix": pa.nulls(len(matched), pa.binary()),
            "sketch": pa.nulls(len(matched), pa.binary()),
            "doc_id": doc_ids[matched],
            "neighbour": doc_ids[roots[matched]],
            "depth": np.maximum(next_lcp[matched], next_lcp[matched - 1]).astype(
                np.int32
            ),
        }
    )
