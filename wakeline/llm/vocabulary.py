"""Exact word counts of a corpus, and the size-limited vocabulary that every task holds."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import (
    SLICE_BYTES,
    hash_affixes,
    hash_strings,
    string_buffers,
    slice_batches,
    split_words,
)

SPELLING_CLASSES = 64
FREQUENCY_CLASSES = 32

# Each output class adds to the per-token cost, so spelling classes are grouped into just a few.
_SPELLINGS_PER_OUTPUT_CLASS = 16

_END_KEY = 0


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``keys[codes[bounds[i]:bounds[i + 1]]]``."""

    keys: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def tokenize_texts(texts: pa.Array) -> Tokens:
    """Split each text into ASCII-lowercased words and append an end token.

    A word's key is a 64-bit hash. Its lowest bits are the word's *spelling class*, which depends
    only on its first two characters and on whether it ends a sentence.
    """
    forms, codes, offsets = split_words(pc.ascii_lower(texts))
    data, byte_offsets = string_buffers(forms)
    ends_sentence = np.isin(data[byte_offsets[1:] - 1], list(b".!?"))
    spelling_class = (hash_affixes(forms, 2) << 1 | ends_sentence) % SPELLING_CLASSES
    keys = (
        hash_strings(forms) // SPELLING_CLASSES * SPELLING_CLASSES + spelling_class
    ).view(np.int64)
    terminated_codes = np.insert(codes, offsets[1:], len(keys))
    return Tokens(
        np.append(keys, _END_KEY), terminated_codes, offsets + np.arange(len(offsets))
    )


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``key`` in ``text``, pre-aggregating within batches."""

    def count_batches(batches):
        for batch in slice_batches(batches, 2 * SLICE_BYTES):
            keys, codes, _ = tokenize_texts(batch["text"])
            yield pa.record_batch({"key": keys, "count": np.bincount(codes)})

    partial_counts = documents.select("text").mapInArrow(
        count_batches, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The ``keys`` and ``counts`` of the end token, followed by those of the most frequent words.

    The first ``modelled`` entries get their own token in the network, and every other word falls
    back to the token of its spelling class. ``class_mass`` is the add-one smoothed count of the
    fallback words in each class, plus one for unseen words.
    """

    keys: np.ndarray
    counts: np.ndarray
    modelled: int
    class_mass: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame, max_modelled: int, max_words: int) -> "Vocabulary":
        """Build from materialized counts, collecting at most ``max_words`` words to the driver."""
        words = counts.filter(F.col("key") != _END_KEY)
        histogram = (
            words.groupBy(F.col("count").alias("level"))
            .count()
            .orderBy(F.desc("level"))
        )
        frequencies, num_words = map(
            np.asarray, histogram.limit(max_words + 1).toArrow().columns
        )
        count_cutoff = int(frequencies[np.cumsum(num_words) > max_words].max(initial=0))
        top_words = words.filter(F.col("count") > count_cutoff).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("key", "ascending")])

        spelling_class = F.when(
            F.col("key") != _END_KEY, F.pmod("key", F.lit(SPELLING_CLASSES))
        )
        totals = (
            counts.groupBy(spelling_class).agg(F.sum("count"), F.count("*")).collect()
        )
        end_count = sum(
            num_tokens for class_id, num_tokens, _ in totals if class_id is None
        )
        keys = np.append(_END_KEY, top_words["key"].to_numpy())
        key_counts = np.append(end_count, top_words["count"].to_numpy())
        modelled = min(max_modelled, len(keys))
        mass = np.ones(SPELLING_CLASSES)
        for class_id, num_tokens, num_distinct in totals:
            if class_id is not None:
                mass[class_id] += num_tokens + num_distinct
        np.subtract.at(
            mass, keys[1:modelled] % SPELLING_CLASSES, key_counts[1:modelled] + 1
        )
        return cls(
            keys,
            key_counts,
            modelled,
            mass,
            *(sum(row[i] for row in totals) for i in (1, 2))
        )

    @property
    def token_counts(self) -> np.ndarray:
        """The add-one smoothed count of each of the network's tokens."""
        return np.append(self.counts[: self.modelled] + 1, self.class_mass)

    @property
    def classes(self) -> np.ndarray:
        """Output class offsets: buckets of equal total sqrt frequency, then spelling groups."""
        weights = np.sqrt(self.counts[: self.modelled] + 1)
        bucket_ids = (np.cumsum(weights) - weights) * FREQUENCY_CLASSES // weights.sum()
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        spelling_offsets = np.arange(
            0, SPELLING_CLASSES + 1, _SPELLINGS_PER_OUTPUT_CLASS
        )
        return np.append(bucket_starts, self.modelled + spelling_offsets)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's vocabulary index (-1 if missing) and token id. Keys must be unique."""
        query_idx = np.asarray(pc.index_in(self.keys, pa.array(keys)).fill_null(-1))
        vocab_idx = np.full(len(keys), -1)
        vocab_idx[query_idx[query_idx >= 0]] = np.flatnonzero(query_idx >= 0)
        is_modelled = (vocab_idx >= 0) & (vocab_idx < self.modelled)
        return vocab_idx, np.where(
            is_modelled, vocab_idx, self.modelled + keys % SPELLING_CLASSES
        ).astype(np.int32)
