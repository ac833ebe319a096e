"""Arrow batches of texts as arrays of words, for the operators that work inside tasks.

A word is a run of anything but ASCII white space. Work that depends only on a word's spelling is
done once for each distinct *form* in a batch.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Text ``i`` consists of the ``forms`` numbered ``codes[bounds[i]:bounds[i + 1]]``."""

    forms: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The words of whole texts. A null text has none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    bounds = lengths_to_offsets(pc.list_value_length(lists))
    filled = np.asarray(pc.binary_length(words)) > 0
    if not filled.all():
        words = words.filter(filled)
        bounds = lengths_to_offsets(filled)[bounds]
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, np.asarray(encoded.indices), bounds)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Even runs of whole texts with about ``size`` bytes at most, which bounds working memory."""
    starts = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)) + 1)
    part = starts[:-1] * -(-starts[-1] // size) // max(starts[-1], 1)
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(texts)]
    yield from (slice(start, end) for start, end in pairwise(cuts))
    # Workers are reused, and Arrow would keep what these slices needed from the next task.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column, cut by :func:`text_slices`."""
    return (
        batch[part] for batch in batches for part in text_slices(batch["text"], size)
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where runs of the given lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``, in double precision. An empty run gives 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=np.float64)
    return sums


def time_major_order(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which a recurrence can step through many sequences at once, and its steps.

    Step ``t`` holds element ``t`` of every sequence that has one, longest sequence first. So the
    sequences of a step are a prefix of those of the step before.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    steps = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    step = owners(steps)
    return bounds[longest_first][np.arange(len(step)) - steps[step]] + step, steps


def string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and their bounds."""
    wide = values.cast(pa.large_binary())
    _, offsets, content = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def segments_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each run of a flat array, without copying it."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    return segments_to_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def binary_to_matrix(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The inverse of :func:`binary_rows`, for at least one value."""
    whole = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return string_buffers(whole)[0].view(dtype).reshape(len(values), -1)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-null string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_affixes(forms: pa.Array, length: int) -> np.ndarray:
    """A hash of each form's first ``length`` characters, or of its last ones if negative."""
    cut = (0, length) if length > 0 else (length, None)
    affixes = pc.utf8_slice_codeunits(forms, *cut).dictionary_encode()
    return combine_hashes(hash_strings(affixes.dictionary), length % 256)[
        np.asarray(affixes.indices)
    ]


def combine_hashes(hashes: np.ndarray, following: np.ndarray | int) -> np.ndarray:
    """Hashes of sequences, each extended by one more element."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += following
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed
