"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, and the languages whose
frequent-word lexicon contains it. Labels exist only at document level, so training sequences are
built by concatenating passages from different documents. This lets the transition weights learn
the cost of a language switch.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.crf import forward_backward
from wakeline.llm.learning import (
    Ftrl,
    TrainingConfig,
    map_text_batches,
    sample_examples,
    train,
)
from wakeline.llm.words import (
    SLICE_BYTES,
    WORD_PATTERN,
    Words,
    lengths_to_offsets,
    combine_hashes,
    hash_affixes,
    hash_strings,
    owners,
    string_buffers,
    segment_sums,
    split_words,
)
from wakeline.runtime import scratch_scope

UNDETERMINED = "und"
FEATURE_BITS = 16
LEXICON_WORDS = 1000

_AFFIX_LENGTHS = (2, 4, -2, -4)
_NGRAM_ORDERS = 3

# Sequences per training step, passages per sequence, and maximum words per passage.
_SEQUENCES, _PASSAGES, _PASSAGE_WORDS = 64, 3, 32
_MIN_STEPS = 30

_SPANS_SCHEMA = (
    "array<struct<lang: string, first_word: long, words: long, confidence: double>>"
)


class _FormFeatures(NamedTuple):
    """Word form ``i`` has ``features[bounds[i]:bounds[i + 1]]``, ignored if it has no letters."""

    features: np.ndarray
    bounds: np.ndarray
    lettered: np.ndarray


@dataclass(frozen=True)
class _Lexicon:
    """Frequent ``words``, each with a hash of the list of languages in which it is frequent."""

    words: pa.Array
    listed_in: np.ndarray

    def features(self, forms: pa.Array) -> _FormFeatures:
        forms = pc.utf8_lower(forms)
        lexicon_indices = np.asarray(pc.index_in(forms, self.words).fill_null(-1))
        word_hashes = [np.append(self.listed_in, np.uint64(0))[lexicon_indices]]
        word_hashes += [hash_affixes(forms, length) for length in _AFFIX_LENGTHS]

        # Each character ends one n-gram of every order, truncated at the start of the word.
        code_points = string_buffers(forms)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(code_points, np.uint32).astype(np.uint64)
        char_offsets = lengths_to_offsets(pc.utf8_length(forms))
        ngrams = []
        context = np.ones(len(code_points), np.uint64)
        for _ in range(_NGRAM_ORDERS):
            hashes = combine_hashes(context, code_points)
            ngrams.append(_hash_to_feature_index(hashes))
            context = np.roll(hashes, 1)
            context[char_offsets[:-1]] = 0
        features = np.insert(
            np.column_stack(ngrams).ravel(),
            np.repeat(char_offsets[:-1] * _NGRAM_ORDERS, len(word_hashes)),
            _hash_to_feature_index(np.column_stack(word_hashes).ravel()),
        )
        offsets = char_offsets * _NGRAM_ORDERS + len(word_hashes) * np.arange(
            len(char_offsets)
        )
        return _FormFeatures(
            features, offsets, np.asarray(pc.match_substring_regex(forms, r"\pL"))
        )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - FEATURE_BITS).astype(np.int32)


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF, with ``weights`` per feature and language, and ``transitions`` per language pair."""

    languages: tuple[str, ...]
    lexicon: _Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return each text's main ``lang`` and its expected share (``score``) of words with letters.

        Null texts and texts without letters get ``und`` with score 0. Ties go to the language
        that sorts first.
        """
        return map_text_batches(
            self._identify, text, "struct<lang: string, score: double>", self._slice
        )

    def spans(self, text: Column | str) -> Column:
        """Return single-language word spans: ``lang``, ``first_word``, ``words``, ``confidence``.

        Words without letters take their neighbours' language. Texts without words have no spans.
        """
        return map_text_batches(self._spans, text, _SPANS_SCHEMA, self._slice)

    @property
    def _slice(self) -> int:
        return SLICE_BYTES * 8 // max(len(self.languages), 4)

    def _marginals(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        words = split_words(texts)
        features, offsets, has_letter = self.lexicon.features(words.forms)
        scores = np.column_stack(
            [
                segment_sums(weights.take(features), offsets)
                for weights in self.weights.T
            ]
        )
        emissions = (scores * has_letter[:, None]).astype(np.float32)[words.codes]
        marginals, _ = forward_backward(emissions, self.transitions, words.bounds)
        return words, marginals, has_letter[words.codes]

    def _identify(self, texts: pa.Array) -> pa.Array:
        words, marginals, has_letter = self._marginals(texts)
        expected_counts = segment_sums(marginals * has_letter[:, None], words.bounds)
        word_counts = expected_counts.sum(axis=1)
        best_lang = np.where(
            word_counts > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        score = expected_counts.max(axis=1) / np.maximum(word_counts, 0.5)
        names = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [names.take(best_lang), score], ["lang", "score"]
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        words, marginals, _ = self._marginals(texts)
        labels = marginals.argmax(axis=1)
        text_ids = owners(words.bounds)
        starts = np.flatnonzero(
            np.diff(text_ids * len(self.languages) + labels, prepend=-1)
        )
        span_offsets = np.append(starts, len(labels))
        fields = {
            "lang": pa.array(self.languages).take(labels[starts]),
            "first_word": starts - words.bounds[text_ids[starts]],
            "words": np.diff(span_offsets),
            "confidence": segment_sums(marginals.max(axis=1), span_offsets)
            / np.diff(span_offsets),
        }
        spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, words.bounds).astype("i4"), spans
        )


def fit_language_tagger(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(8_000, epochs=2),
) -> LanguageTagger:
    """Fit a tagger on ``text`` and ``label`` joined on ``doc_id``, sampled according to ``config``.

    The sample is balanced across languages. Null IDs, null labels and texts without words are
    skipped, and examples are deduplicated. With no examples, the only language is ``und``.
    """
    with scratch_scope(documents.sparkSession):
        examples = sample_examples(documents, labels, config, balanced=True)
        languages = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        trainer = _CrfTrainer(
            tuple(languages or [UNDETERMINED]), _build_lexicon(examples)
        )
        n_langs = len(trainer.languages)
        optimiser = Ftrl.start(
            (1 << FEATURE_BITS) + n_langs, n_langs, rate=0.3, l1=0.1, l2=1.0
        )
        weights = train(examples, optimiser, trainer.learn, config)
    return LanguageTagger(
        trainer.languages, trainer.lexicon, weights[:-n_langs], weights[-n_langs:]
    )


def _build_lexicon(examples: DataFrame) -> _Lexicon:
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0))
    counts = (
        examples.select("label", word.alias("word")).groupBy("label", "word").count()
    )
    rank_window = Window.partitionBy("label").orderBy(F.desc("count"), "word")
    entries = (
        counts.filter("count > 2")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= LEXICON_WORDS)
        .groupBy("word")
        .agg(
            F.array_join(F.sort_array(F.collect_list("label")), " ").alias("languages")
        )
        .toArrow()
    )
    words, languages = (column.combine_chunks() for column in entries.columns)
    return _Lexicon(words, hash_strings(languages))


@dataclass(frozen=True)
class _CrfTrainer:
    """Maximises the CRF's conditional likelihood. The optimiser's last rows hold the transitions."""

    languages: tuple[str, ...]
    lexicon: _Lexicon

    def learn(
        self, optimiser: Ftrl, batch: pa.RecordBatch, rng: np.random.Generator
    ) -> None:
        words = split_words(batch["text"])
        if not len(words.codes):
            return
        forms = self.lexicon.features(words.forms)
        labels = np.asarray(pc.index_in(batch["label"], pa.array(self.languages)))
        words_per_step = _SEQUENCES * _PASSAGES * _PASSAGE_WORDS // 2
        for _ in range(max(len(words.codes) // words_per_step, _MIN_STEPS)):
            word_indices, text_ids, offsets = _make_code_switched_sequences(
                words.bounds, rng
            )
            self._step(
                optimiser, forms, words.codes[word_indices], labels[text_ids], offsets
            )

    def _step(self, optimiser, forms: _FormFeatures, codes, labels, offsets) -> None:
        positions, feature_offsets = _concat_ranges(
            forms.bounds[codes], np.diff(forms.bounds)[codes]
        )
        features, inverse = np.unique(forms.features[positions], return_inverse=True)
        n_langs = len(self.languages)
        has_letter = forms.lettered[codes, None]
        indices = np.append(features, (1 << FEATURE_BITS) + np.arange(n_langs))
        weights = optimiser.weights(indices)
        emissions = segment_sums(weights[inverse], feature_offsets) * has_letter
        marginals, grad_transitions = forward_backward(
            emissions, weights[-n_langs:], offsets
        )

        # The gradient is the expected counts minus the observed counts.
        errors = ((marginals - np.eye(n_langs)[labels]) * has_letter).T
        grad_features = [
            np.bincount(inverse, np.repeat(error, np.diff(feature_offsets)))
            for error in errors
        ]
        successors = np.delete(np.arange(len(labels)), offsets[:-1])
        np.subtract.at(
            grad_transitions, (labels[successors - 1], labels[successors]), 1
        )
        optimiser.update(
            indices,
            weights,
            np.vstack([np.column_stack(grad_features), grad_transitions]),
        )


def _make_code_switched_sequences(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample code-switched sequences as word indices, each word's text, and sequence offsets."""
    sizes = np.diff(offsets)
    text_ids = rng.choice(np.flatnonzero(sizes), _SEQUENCES * _PASSAGES)
    lengths = np.minimum(
        rng.integers(1, _PASSAGE_WORDS + 1, len(text_ids)), sizes[text_ids]
    )
    word_indices, passage_offsets = _concat_ranges(
        offsets[text_ids] + rng.integers(sizes[text_ids] - lengths + 1), lengths
    )
    return word_indices, np.repeat(text_ids, lengths), passage_offsets[::_PASSAGES]


def _concat_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the given ranges, and the offsets between ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
