"""Score documents with a GRU language model trained on the corpus.

The network predicts common words directly. For any other word it predicts the spelling class, and
the word's exact corpus count gives its probability within that class. This keeps the network size
fixed while the model covers a vocabulary of any size.

Training reads every document. Each task runs truncated backpropagation on its partition from the
same initial weights, and the results are averaged after each stage.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.gru import Gru
from wakeline.llm.vocabulary import Vocabulary, count_tokens, tokenize_texts
from wakeline.llm.words import (
    SLICE_BYTES,
    lengths_to_offsets,
    segment_sums,
    slice_batches,
)
from wakeline.runtime import materialize

_HASH_BUCKETS = 1 << 20
_UPDATES_PER_SLICE = 64
_MAX_PARALLEL_SEQUENCES = 512

# A time step costs about the same for one text as for hundreds, so larger batches are faster.
_TRAIN_BATCH_BYTES = 2 * SLICE_BYTES
_SCORE_BATCH_BYTES = 4 * SLICE_BYTES

# Weights are averaged in chunks of this size to distribute the work across the cluster.
_WEIGHTS_PER_CHUNK = 1024

_WEIGHT_CHUNK_SCHEMA = "start long, tokens long, weights binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<long>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training settings.

    The network has ``hidden`` units and predicts ``modelled_words`` words directly. Counts are
    broadcast for at most ``held_words`` words and joined for the rest. Documents are split across
    ``stages``; a corpus too small to give each stage ``stage_tokens`` is read more than once.
    """

    hidden: int = 16
    modelled_words: int = 4096
    held_words: int = 400_000
    window: int = 16
    stages: int = 4
    stage_tokens: int = 2_000_000
    rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: materialized token ``counts``, their ``vocabulary``, and GRU ``weights``."""

    counts: DataFrame
    vocabulary: Vocabulary
    hidden: int
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log10 probability of each full ``text``, carrying hidden state throughout.

        Returns one row per input row, including null and duplicate IDs: ``doc_id``, ``n_tokens``
        (words plus the end token), ``n_known`` (tokens seen in training), ``base_score`` (add-one
        smoothed unigrams) and ``score``. Null or empty text is scored as just the end token.
        Empty input produces empty output.
        """
        vocab_broadcast = _broadcast_vocabulary(documents, self.vocabulary)
        hidden_size, weights = self.hidden, self.weights

        def score_partition(batches):
            vocabulary = Vocabulary(**vocab_broadcast.value)
            network = Gru(vocabulary.classes, hidden_size, weights)
            return (
                _score(batch, vocabulary, network)
                for batch in slice_batches(batches, _SCORE_BATCH_BYTES)
            )

        texts = documents.select(F.col("doc_id").cast("long"), "text")
        scored = texts.mapInArrow(score_partition, _SCORE_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
        scored = materialize(scored)
        rare_word_stats = (
            scored.select("row", F.explode("rare").alias("key"))
            .join(self.counts, "key")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        n_rare_known, rare_log_counts = (
            F.coalesce(name, F.lit(0)) for name in ("known", "logs")
        )
        log_denominator = math.log10(
            self.vocabulary.total + self.vocabulary.distinct + 1
        )
        return scored.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + n_rare_known).alias("n_known"),
            (
                F.col("log_counts")
                + rare_log_counts
                - F.col("n_tokens") * log_denominator
            ).alias("base_score"),
            (F.col("score") + rare_log_counts).alias("score"),
        )


def fit_language_model(
    documents: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Fit a model on every full ``text``, including duplicates. Null text is treated as empty.

    With no documents, the network stays untrained and every token is unknown.
    """
    texts = documents.select("text")
    counts = materialize(count_tokens(texts))
    vocabulary = Vocabulary.of(counts, config.modelled_words, config.held_words)
    vocab_broadcast = _broadcast_vocabulary(texts, vocabulary)
    initial_network = Gru.untrained(
        vocabulary.classes, config.hidden, vocabulary.token_counts, config.seed
    )
    weights = initial_network.vector

    fraction = max(
        1 / config.stages, min(1, config.stage_tokens / max(vocabulary.total, 1))
    )
    bucket = F.pmod(F.xxhash64(F.lit(config.seed), "text"), F.lit(_HASH_BUCKETS))
    for stage in range(config.stages):
        stage_bucket = F.pmod(
            bucket - stage * _HASH_BUCKETS // config.stages, F.lit(_HASH_BUCKETS)
        )
        replicas = _train_replicas(
            texts.filter(stage_bucket <= fraction * _HASH_BUCKETS),
            vocab_broadcast,
            weights,
            config,
            stage,
        )
        weights = _average_replicas(replicas, otherwise=weights)
    vocab_broadcast.unpersist()
    return LanguageModel(counts, vocabulary, config.hidden, weights)


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary's fields, which take 16 bytes per in-memory word."""
    return df.sparkSession.sparkContext.broadcast(vars(vocabulary))


def _train_replicas(
    texts: DataFrame,
    vocab_broadcast: Broadcast,
    weights: np.ndarray,
    config: LanguageModelConfig,
    stage: int,
) -> DataFrame:
    """Run AdaGrad per partition and return chunks of ``weights`` with their ``tokens`` count."""
    learning_rate = config.rate / (1 + stage)

    def train_partition(batches):
        vocabulary = Vocabulary(**vocab_broadcast.value)
        network = Gru(vocabulary.classes, config.hidden, weights.copy())
        grad_sq_sum, n_tokens = np.ones_like(weights), 0
        for batch in slice_batches(batches, _TRAIN_BATCH_BYTES):
            keys, codes, _ = tokenize_texts(batch["text"])
            tokens = vocabulary.look_up(keys)[1][codes]
            n_streams = min(
                -(-len(tokens) // (config.window * _UPDATES_PER_SLICE)),
                _MAX_PARALLEL_SEQUENCES,
            )
            for gradient in network.gradients(tokens, n_streams, config.window):
                grad_sq_sum += gradient * gradient
                network.vector -= learning_rate * gradient / np.sqrt(grad_sq_sum)
            n_tokens += len(tokens)
        if n_tokens:
            starts = range(0, len(weights), _WEIGHTS_PER_CHUNK)
            chunks = [
                network.vector[start : start + _WEIGHTS_PER_CHUNK].tobytes()
                for start in starts
            ]
            yield pa.record_batch(
                {"start": starts, "tokens": [n_tokens] * len(starts), "weights": chunks}
            )

    return texts.mapInArrow(train_partition, _WEIGHT_CHUNK_SCHEMA)


def _average_replicas(replicas: DataFrame, otherwise: np.ndarray) -> np.ndarray:
    """Average the replicas, weighted by token count. Only the result is collected to the driver."""

    def average_chunks(batches):
        token_counts = defaultdict(int)
        weighted_sums = defaultdict(float)
        for batch in batches:
            for start, n_tokens, chunk in zip(*batch.to_pydict().values()):
                token_counts[start] += n_tokens
                weighted_sums[start] += np.frombuffer(chunk, np.float32) * np.float64(
                    n_tokens
                )
        if token_counts:
            means = [
                (weighted_sums[start] / token_counts[start]).astype(np.float32)
                for start in token_counts
            ]
            yield pa.record_batch(
                {"start": list(token_counts), "weights": list(map(bytes, means))}
            )

    averaged = replicas.repartition("start").mapInArrow(
        average_chunks, "start long, weights binary"
    )
    chunks = [
        np.frombuffer(chunk, np.float32) for _, chunk in sorted(averaged.collect())
    ]
    return np.concatenate(chunks) if chunks else otherwise


def _score(
    batch: pa.RecordBatch, vocabulary: Vocabulary, network: Gru
) -> pa.RecordBatch:
    """Score a batch, treating ``rare`` words (whose counts are not broadcast) as unseen."""
    keys, codes, offsets = tokenize_texts(batch["text"])
    vocab_indices, token_ids = vocabulary.look_up(keys)
    counts = np.where(vocab_indices >= 0, vocabulary.counts[vocab_indices], 0)
    log_counts = np.log10(counts + 1)
    word_log_probs = log_counts - np.log10(vocabulary.token_counts)[token_ids]
    network_scores = segment_sums(
        network.log_probabilities(token_ids[codes], offsets), offsets
    ) / math.log(10)
    is_rare = (vocab_indices < 0)[codes]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(lengths_to_offsets((counts > 0)[codes])[offsets]),
            "log_counts": segment_sums(log_counts[codes], offsets),
            "score": network_scores + segment_sums(word_log_probs[codes], offsets),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[offsets].astype("i4"), keys[codes[is_rare]]
            ),
        }
    )
