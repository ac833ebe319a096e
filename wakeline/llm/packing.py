"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

A document of 2,600 tokens becomes sequences of 1,024, 1,024, 512, 32 and 8. No sequence crosses
a document boundary or needs padding, and all sequences in a training batch have the same length.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.tokenizing import Encoder
from wakeline.llm.words import (
    SLICE_BYTES,
    segments_to_binary,
    lengths_to_offsets,
    slice_batches,
)

_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
    "first_sequence_id long, batch_id long, ids binary"
)

# Each task assigns sequence and batch ids from its own disjoint range.
_IDS_PER_TASK = 1 << 36


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 16_384,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split into sequences of power-of-two lengths.

    Returns one row per sequence: ``doc_id``, its ``start`` offset in the document, ``length``,
    ``doc_tokens``, a unique ``sequence_id``, the document's ``first_sequence_id``, ``batch_id``
    and the token ``ids`` as little-endian uint32 values. A batch holds equal-length sequences in
    input order, totalling ``batch_tokens`` tokens; only a task's last batch of each length may be
    smaller. No shuffle is required.

    A null or empty text produces only ``end_id``, and long texts are never truncated.
    Special-token strings are encoded as ordinary text. Rows with null or duplicate ids are packed
    too; ``first_sequence_id`` distinguishes them. Empty input produces empty output.
    """
    if max_length < 1 or max_length & (max_length - 1) or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    bucket_sizes = max_length >> np.arange(max_length.bit_length())
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def pack_partition(batches):
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        base_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        bucket_counts = np.zeros(len(bucket_sizes), np.int64)
        for batch in slice_batches(batches, 2 * SLICE_BYTES):
            token_ids, doc_offsets = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4")
            token_counts = np.diff(doc_offsets) + 1
            doc_idx, bucket_idx = _split_into_bucket_sizes(token_counts, bucket_sizes)
            sequence_offsets = lengths_to_offsets(bucket_sizes[bucket_idx])
            sequence_id = base_id + bucket_counts.sum() + np.arange(len(bucket_idx))
            batch_idx = (
                _allocate_bucket_slots(bucket_idx, bucket_counts)
                * bucket_sizes[bucket_idx]
                // batch_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": sequence_offsets[:-1]
                    - lengths_to_offsets(token_counts)[doc_idx],
                    "length": bucket_sizes[bucket_idx],
                    "doc_tokens": token_counts[doc_idx],
                    "sequence_id": sequence_id,
                    "first_sequence_id": sequence_id[np.searchsorted(doc_idx, doc_idx)],
                    "batch_id": base_id + batch_idx * len(bucket_sizes) + bucket_idx,
                    "ids": segments_to_binary(token_ids, sequence_offsets),
                }
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, _SCHEMA
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by ``length``."""
    sequences.write.partitionBy("length").parquet(output_dir)


def _split_into_bucket_sizes(
    token_counts: np.ndarray, bucket_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's document and bucket index, longest first within each document."""
    sequence_counts = token_counts[:, None] // bucket_sizes
    sequence_counts[:, 1:] %= 2
    return np.divmod(
        np.repeat(np.arange(sequence_counts.size), sequence_counts.ravel()),
        len(bucket_sizes),
    )


def _allocate_bucket_slots(
    bucket_idx: np.ndarray, bucket_counts: np.ndarray
) -> np.ndarray:
    """Assign each sequence the next slot in its bucket, updating ``bucket_counts`` in place."""
    running_counts = np.cumsum(
        bucket_idx[:, None] == np.arange(len(bucket_counts)), axis=0
    )
    slots = (
        bucket_counts[bucket_idx]
        + running_counts[np.arange(len(bucket_idx)), bucket_idx]
        - 1
    )
    bucket_counts += running_counts[-1]
    return slots
