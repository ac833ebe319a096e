"""Fit sparse linear models on Spark and apply them to text columns.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): every shard of the
examples runs online updates from the same state, and the states are then averaged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.words import SLICE_BYTES, slice_batches, text_slices
from wakeline.runtime import materialize

_MIN_STEPS_PER_EPOCH = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_examples`` labelled documents are used, untruncated."""

    max_examples: int = 20_000
    shards: int = 8
    epochs: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal (follow-the-regularised-leader) optimiser (McMahan et al., 2013).

    ``state`` holds two accumulators per weight: the adjusted gradient sum and the sum of squared
    gradients. Weights are derived in closed form, and are exactly 0 within the ``l1`` threshold.
    """

    state: np.ndarray
    rate: float
    l1: float = 0.0
    l2: float = 0.0
    smoothing: float = 1.0

    @classmethod
    def start(cls, *shape: int, **settings: float) -> "Ftrl":
        return cls(np.zeros((2, *shape), np.float32), **settings)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        grad_sum, grad_sq_sum = self.state[:, indices]
        denominator = (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        return (np.clip(grad_sum, -self.l1, self.l1) - grad_sum) / denominator

    def update(
        self, indices: np.ndarray, weights: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Apply a ``gradient`` computed at the current ``weights``. ``indices`` must be unique."""
        old_sq_sum = self.state[1, indices]
        new_sq_sum = old_sq_sum + gradient**2
        self.state[0, indices] += (
            gradient - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.rate * weights
        )
        self.state[1, indices] = new_sq_sum


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    balanced: bool = False,
) -> DataFrame:
    """Return a materialized, size-limited sample of distinct ``text`` and ``label`` pairs.

    Rows with a null ID or label are dropped, and null text becomes an empty string. If
    ``balanced``, labels are sampled about equally, provided they have enough rows.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    sample_key = F.pmod(F.xxhash64(F.lit(config.seed), "doc_id"), F.lit(1 << 53)).cast(
        "double"
    )
    if balanced:
        valid_labels = valid_labels.join(
            materialize(valid_labels.groupBy("label").count()), "label"
        )
        sample_key *= F.col("count")
    # The limit bounds the size of the broadcast.
    sampled_labels = valid_labels.orderBy(sample_key, "doc_id", "label").limit(
        config.max_examples
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        examples.selectExpr("coalesce(text, '') AS text", "label").distinct()
    )


def train(
    examples: DataFrame,
    optimiser: Ftrl,
    train_batch: Callable[[Ftrl, pa.RecordBatch, np.random.Generator], None],
    config: TrainingConfig,
) -> np.ndarray:
    """Call ``train_batch`` on every batch in every epoch and return the final weights.

    Sharding and row order depend only on the examples, so a retried task produces the same state.
    Each weight is averaged over the shards that updated it.
    """
    row_hash = F.xxhash64(F.lit(config.seed), "text", "label")
    shard_id = F.pmod(row_hash, F.lit(config.shards)).cast("int")
    shards = (
        examples.repartitionById(config.shards, shard_id)
        .sortWithinPartitions(row_hash)
        .persist()
    )
    try:
        for epoch in range(config.epochs):
            run_epoch = _make_epoch_runner(optimiser, train_batch, [config.seed, epoch])
            delta_sum = np.zeros_like(optimiser.state)
            shard_counts = np.zeros(delta_sum.shape[1:], np.float32)
            for (delta_bytes,) in shards.mapInArrow(
                run_epoch, "change binary"
            ).collect():
                delta = np.frombuffer(delta_bytes, np.float32).reshape(delta_sum.shape)
                delta_sum += delta
                shard_counts += delta.any(axis=0)
            optimiser = replace(
                optimiser,
                state=optimiser.state + delta_sum / np.maximum(shard_counts, 1),
            )
    finally:
        shards.unpersist()
    return optimiser.weights()


def _make_epoch_runner(
    optimiser: Ftrl, train_batch: Callable, seed: list[int]
) -> Callable:
    def run_epoch(batches):
        local_optimiser = replace(optimiser, state=optimiser.state.copy())
        rng = np.random.default_rng(seed)
        for batch in slice_batches(batches):
            train_batch(local_optimiser, batch, rng)
        yield pa.record_batch(
            {"change": [(local_optimiser.state - optimiser.state).tobytes()]}
        )

    return run_epoch


def shuffle_example_indices(count: int, rng: np.random.Generator) -> list[int]:
    """Return shuffled indices of ``count`` examples, repeating small sets so training converges."""
    return (rng.permutation(count * -(-_MIN_STEPS_PER_EPOCH // count)) % count).tolist()


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts, ``batch_bytes`` bytes at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[part]) for part in text_slices(texts, batch_bytes)]
            )

    return F.arrow_udf(run, return_type)(text)
