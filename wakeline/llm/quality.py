"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

N-grams are built from three word representations: spelling, *shape* (case, leading and trailing
punctuation, approximate length), and whether the word repeats the previous one. The last two let
the model recognize all-caps text, symbol noise and repetition in words not seen during training.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wakeline.llm.learning import (
    Ftrl,
    TrainingConfig,
    map_text_batches,
    sample_examples,
    sigmoid,
    train,
    shuffle_example_indices,
)
from wakeline.llm.words import (
    combine_hashes,
    hash_strings,
    owners,
    string_buffers,
    segment_sums,
    split_words,
)
from wakeline.runtime import scratch_scope

FEATURE_BITS = 18
NGRAM_ORDERS = 2

_INTERCEPT_INDEX = 0

# Character class of each byte, for word shapes. Punctuation and symbols map to themselves.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASS[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of ``2 ** FEATURE_BITS`` features."""

    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each full text, without a shuffle.

        Identical texts get the same score. A text that is null or has no words uses only the
        intercept.
        """
        return map_text_batches(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        rows = _extract_features(texts)
        return pa.array(
            sigmoid(
                segment_sums(self.weights[rows.features] * rows.values, rows.bounds)
            )
        )


def fit_quality(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model that predicts ``label`` from ``text``, on a sample capped by ``training``.

    Labels are 0 or 1 and are joined on ``doc_id``. Null ids and labels are skipped, and examples
    are deduplicated. A text with both labels counts as an example of each class. With no examples,
    every text scores 0.5.
    """
    optimiser = Ftrl.start(1 << FEATURE_BITS, rate=2.0, l1=0.02, l2=0.01)
    with scratch_scope(documents.sparkSession):
        examples = sample_examples(documents, labels, training)
        return QualityModel(train(examples, optimiser, _train_on_batch, training))


def _train_on_batch(
    optimiser: Ftrl, batch: pa.RecordBatch, chance: np.random.Generator
) -> None:
    rows = _extract_features(batch["text"])
    labels = batch["label"].to_pylist()
    for row_idx in shuffle_example_indices(len(batch), chance):
        row_slice = slice(*rows.bounds[row_idx : row_idx + 2])
        features = rows.features[row_slice]
        values = rows.values[row_slice]
        weights = optimiser.weights(features)
        optimiser.update(
            features, weights, (sigmoid(weights @ values) - labels[row_idx]) * values
        )


class _SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _extract_features(texts: pa.Array) -> _SparseRows:
    """Extract hashed n-gram features, normalized for text length as sqrt(count / word count)."""
    words = split_words(texts)
    text_idx = owners(words.bounds)
    row_starts = np.arange(len(texts) + 1) << FEATURE_BITS
    flat_indices = [row_starts[:-1] + _INTERCEPT_INDEX]
    word_hashes = hash_strings(words.forms)[words.codes]
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    for tokens in (word_hashes, _word_shapes(words.forms)[words.codes], is_repeat):
        ngrams = np.ones(len(tokens) + 1, np.uint64)
        for shift in range(NGRAM_ORDERS):
            ngrams = combine_hashes(ngrams[:-1], tokens[shift:])
            feature_idx = np.maximum(
                ngrams >> 64 - FEATURE_BITS, _INTERCEPT_INDEX + 1
            ).view(np.int64)
            start_text = text_idx[: len(ngrams)]
            end_text = text_idx[shift:]
            flat_indices.append(
                (start_text << FEATURE_BITS | feature_idx)[start_text == end_text]
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(flat_indices, row_starts)
    values = np.sqrt(
        counts / np.maximum(np.diff(words.bounds), 1)[flat_indices >> FEATURE_BITS]
    )
    values[offsets[:-1]] = 1
    return _SparseRows(
        flat_indices & (1 << FEATURE_BITS) - 1, values.astype(np.float32), offsets
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = string_buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shape = np.minimum(np.log2(np.diff(offsets)), 5).astype(np.uint64)
    for byte_idx in (first, np.minimum(first + 1, last), last):
        shape = shape << 8 | _BYTE_CLASS[data[byte_idx]]
    return shape
