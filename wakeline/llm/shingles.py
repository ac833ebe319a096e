"""Word shingle sets: hashing, MinHash signatures and exact intersection sizes."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.words import (
    lengths_to_offsets,
    combine_hashes,
    hash_strings,
    owners,
    split_words,
)

# Shingles processed per batch, to bound intermediate matrix sizes regardless of text length.
_HASH_BATCH_SIZE = 512
_COMPARE_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle, and
    a text with no words produces none.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    starts = offsets + width * np.arange(len(offsets))
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[np.arange(len(codes)) + width * owners(offsets)] = hash_strings(
        vocabulary
    )[codes]
    shingles = word_hashes[: starts[-1]]
    for shift in range(1, width):
        shingles = combine_hashes(shingles, word_hashes[shift : starts[-1] + shift])
    for start, length in zip(starts.tolist(), np.diff(offsets).tolist()):
        hashes = np.sort(
            shingles[start : start + max(length - width + 1, min(length, 1))]
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash signature, with one permutation per odd 32-bit multiplier."""
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _HASH_BATCH_SIZE):
        batch = shingles[start : start + _HASH_BATCH_SIZE, None].astype(np.uint32)
        np.minimum(signature, (batch * multipliers).min(axis=0), out=signature)
    return signature


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with set sizes on the diagonal.

    Multiplies an incidence matrix by its transpose, using only shingles found in multiple sets.
    """
    sizes = [len(shingles) for shingles in sets]
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles, kind="stable")
    all_shingles = all_shingles[order]
    set_idx = owners(lengths_to_offsets(sizes))[order]
    is_repeat = np.concatenate(
        [[False], all_shingles[1:] == all_shingles[:-1], [False]]
    )
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    batch_idx, col_idx = np.divmod(col_idx, _COMPARE_BATCH_SIZE)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise(lengths_to_offsets(np.bincount(batch_idx))):
        incidence = np.zeros((len(sets), col_idx[end - 1] + 1), np.float32)
        incidence[set_idx[start:end], col_idx[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
