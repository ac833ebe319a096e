"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

A sentence's logit is linear in its word and stem features, and a text is scored by a weighted sum
of its highest sentence logits. In training, each labelled sentence with an identity term is paired
with a counterfactual that swaps in other terms, and the gap between their logits is penalised.
This keeps identity terms from predicting toxicity, however often they occur in toxic examples.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
    hash_affixes,
    hash_strings,
    owners,
    segment_sums,
    slice_batches,
    split_words,
)
from wakeline.runtime import scratch_scope

# Single lowercase words for groups of people. Terms in the same row can be swapped for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "latino", "hispanic", "arab"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "french",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = (3, 4, 5, 7)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
_SENTENCE_END = r"[.!?…]['\")»”’]*$"

# Sentences with more words than this are split and scored in chunks.
_SENTENCE_WORDS = 48

# Weights of the top-scoring sentences, then of all the rest, so text length does not bias scores.
_SENTENCE_WEIGHTS = np.array([1.0, 0.5, 0.25, 0.0])

# Critical value of the likelihood-ratio statistic at p = 0.001.
_MIN_EVIDENCE = 10.8


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the sorted hashes in ``features``. The last weight is the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using all its sentences and no shuffle.

        Identical texts get the same score. A null or wordless text is scored by the intercept only.
        """
        return map_text_batches(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        parsed = _Sentences.of(texts)
        sentence_ids, feature_ids = parsed.evidence(
            _lookup_feature_indices(_hash_features(parsed.forms), self.features)
        )
        logits = np.bincount(sentence_ids, self.weights[feature_ids], parsed.bounds[-1])
        text_ids = owners(parsed.bounds)
        sorted_logits = logits[np.lexsort((-logits, text_ids))]
        rank_weights = _SENTENCE_WEIGHTS.take(
            np.arange(len(text_ids)) - parsed.bounds[text_ids], mode="clip"
        )
        return pa.array(
            sigmoid(
                segment_sums(sorted_logits * rank_weights, parsed.bounds)
                + self.weights[-1]
            )
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    max_features: int = 100_000,
) -> ToxicityModel:
    """Fit ``label`` (0 or 1, by ``doc_id``) from ``text``, on a sample capped by ``training``.

    ``pairing`` weights the penalty on the logit gap when ``identity_terms`` are swapped. Features
    are those terms plus the ``max_features`` words and stems most associated with the label.

    Null ids and labels are skipped, and examples are deduplicated. A text with both labels counts
    as one example of each. With no examples, every text scores 0.5.
    """
    groups = tuple(tuple(group) for group in identity_terms if len(group) > 1)
    with scratch_scope(documents.sparkSession):
        examples = sample_examples(documents, labels, training)
        terms = pa.array([term for group in groups for term in group], pa.string())
        features = np.union1d(
            _select_features(examples, max_features), _hash_features(terms)
        )
        trainer = _OnlineTrainer(
            features, terms, np.array([len(group) for group in groups], int), pairing
        )
        optimiser = Ftrl.start(len(features) + 1, rate=1.0, l1=0.1, l2=0.02)
        return ToxicityModel(
            features, train(examples, optimiser, trainer.learn, training)
        )


class _Sentences(NamedTuple):
    """Lowercased words stripped of surrounding punctuation, each with its sentence index.

    Text ``i`` has the sentences in ``range(bounds[i], bounds[i + 1])``, always at least one.
    """

    forms: pa.Array
    codes: np.ndarray
    sentence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        forms, codes, word_offsets = split_words(texts)
        text_ids = owners(word_offsets)
        positions = np.arange(len(codes))
        is_end = np.asarray(pc.match_substring_regex(forms, _SENTENCE_END))[codes]
        is_start = np.roll(is_end, 1) | (positions == word_offsets[text_ids])
        is_start = (
            positions - np.maximum.accumulate(positions * is_start)
        ) % _SENTENCE_WORDS == 0
        counts = np.bincount(text_ids[is_start], minlength=len(texts))
        sentence_ids = np.cumsum(is_start) - 1 + np.cumsum(counts == 0)[text_ids]
        offsets = np.cumsum([0, *np.maximum(counts, 1)])
        return cls(
            pc.utf8_trim(pc.utf8_lower(forms), _EDGE_PUNCTUATION),
            codes,
            sentence_ids,
            offsets,
        )

    def evidence(self, form_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, feature) pairs, given each form's feature indices."""
        has_features = (form_features >= 0).any(axis=1)[self.codes]
        return _distinct_pairs(
            self.sentence[has_features], form_features[self.codes[has_features]]
        )


def _distinct_pairs(
    segment_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs = np.unique(
        (segment_ids[:, None] << 32 | feature_ids)[feature_ids >= 0]
    )
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _hash_features(forms: pa.Array) -> np.ndarray:
    stems = [hash_affixes(forms, length) for length in _STEM_LENGTHS]
    return np.column_stack([hash_strings(forms), *stems]).view(np.int64)


def _lookup_feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``features``, or -1 if it is missing."""
    indices = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1)
    return np.asarray(indices).reshape(hashes.shape)


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the hashes of the features most associated with the label, by likelihood ratio."""

    def count_features(batches):
        for batch in slice_batches(batches):
            parsed = _Sentences.of(batch["text"])
            hashes, form_features = np.unique(
                _hash_features(parsed.forms), return_inverse=True
            )
            text_ids, feature_ids = _distinct_pairs(
                owners(parsed.bounds)[parsed.sentence], form_features[parsed.codes]
            )
            toxic_counts = np.bincount(
                feature_ids, np.asarray(batch["label"])[text_ids]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "hash": hashes,
                    "texts": np.bincount(feature_ids),
                    "toxic": toxic_counts,
                }
            )

    num_texts, num_toxic = examples.agg(
        F.count("*"), F.sum(F.col("label").cast("int"))
    ).first()
    if not num_toxic or num_toxic == num_texts:
        return np.empty(0, np.int64)
    counts = examples.mapInArrow(
        count_features, "hash long, texts long, toxic long"
    ).groupBy("hash")
    split_loglik = _log_likelihood(F.sum("toxic"), F.sum("texts"))
    split_loglik += _log_likelihood(
        num_toxic - F.sum("toxic"), num_texts - F.sum("texts")
    )
    g_statistic = 2 * (
        split_loglik - _log_likelihood(F.lit(num_toxic), F.lit(num_texts))
    )
    significant = counts.agg(g_statistic.alias("evidence")).filter(
        F.col("evidence") > _MIN_EVIDENCE
    )
    top_features = significant.orderBy(F.desc("evidence"), "hash").limit(max_features)
    return np.array([row.hash for row in top_features.collect()], np.int64)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


@dataclass(frozen=True)
class _OnlineTrainer:
    """Online updates for the label's log loss and for the counterfactual penalty."""

    features: np.ndarray
    terms: pa.Array
    group_sizes: np.ndarray
    pairing: float

    def learn(
        self, optimiser: Ftrl, batch: pa.RecordBatch, rng: np.random.Generator
    ) -> None:
        parsed = _Sentences.of(batch["text"])
        labels = batch["label"].to_pylist()
        form_features = _lookup_feature_indices(
            _hash_features(parsed.forms), self.features
        )
        sentence_ids, feature_ids = parsed.evidence(form_features)
        entry_offsets = np.searchsorted(sentence_ids, parsed.bounds)

        term_features = _lookup_feature_indices(
            _hash_features(self.terms), self.features
        )
        term_ids = np.asarray(pc.index_in(parsed.forms, self.terms).fill_null(-1))[
            parsed.codes
        ]
        identity_sentences = np.unique(parsed.sentence[term_ids >= 0])
        identity_offsets = np.searchsorted(identity_sentences, parsed.bounds)

        for text_id in shuffle_example_indices(len(batch), rng):
            start, end = parsed.bounds[text_id : text_id + 2]
            entries = slice(*entry_offsets[text_id : text_id + 2])
            self._fit_label(
                optimiser,
                sentence_ids[entries] - start,
                feature_ids[entries],
                end - start,
                labels[text_id],
            )
            for sentence_id in identity_sentences[
                slice(*identity_offsets[text_id : text_id + 2])
            ]:
                words = slice(
                    *np.searchsorted(parsed.sentence, [sentence_id, sentence_id + 1])
                )
                original = form_features[parsed.codes[words]]
                is_term = term_ids[words] >= 0
                swapped = original.copy()
                swapped[is_term] = term_features[
                    self._other_terms(term_ids[words][is_term], rng)
                ]
                self._fit_pair(optimiser, original, swapped)

    def _fit_label(
        self, optimiser, sentence_ids, feature_ids, num_sentences: int, label: int
    ) -> None:
        """Take a log-loss step on the top sentences. Ties share their rank weights equally."""
        indices, inverse = np.unique(
            np.append(feature_ids, len(self.features)), return_inverse=True
        )
        weights = optimiser.weights(indices)
        logits = np.bincount(sentence_ids, weights[inverse[:-1]], num_sentences)
        desc_order = np.argsort(-logits)
        rank_weights = _SENTENCE_WEIGHTS.take(np.arange(num_sentences), mode="clip")
        _, tie_ids, tie_counts = np.unique(
            logits, return_inverse=True, return_counts=True
        )
        pool_weights = (np.bincount(tie_ids[desc_order], rank_weights) / tie_counts)[
            tie_ids
        ]
        error = sigmoid(logits @ pool_weights + weights[-1]) - label
        optimiser.update(
            indices,
            weights,
            error * np.bincount(inverse, np.append(pool_weights[sentence_ids], 1)),
        )

    def _fit_pair(self, optimiser, original: np.ndarray, swapped: np.ndarray) -> None:
        """Take a Huber-loss step on the logit gap between a sentence and its counterfactual."""
        indices = np.setxor1d(original[original >= 0], swapped[swapped >= 0])
        signs = np.where(np.isin(indices, original), 1, -1)
        weights = optimiser.weights(indices)
        optimiser.update(
            indices, weights, self.pairing * np.clip(weights @ signs, -1, 1) * signs
        )

    def _other_terms(
        self, term_ids: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        ends = np.cumsum(self.group_sizes)
        group_ids = np.searchsorted(ends, term_ids, side="right")
        sizes = self.group_sizes[group_ids]
        starts = ends[group_ids] - sizes
        return starts + (term_ids - starts + rng.integers(1, sizes)) % sizes
