"""Test GRU gradients against finite differences and document scores against exact counts."""

import math
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import LONG_TEXT, documents, make_text
from wakeline.llm import gru, queries
from wakeline.llm.gru import END, Gru
from wakeline.llm.lm_scoring import LanguageModelConfig, fit_language_model

CLASSES = np.array([0, 1, 4, 6, 7])


@pytest.fixture
def network():
    num_params = len(Gru(CLASSES, 3).vector)
    return Gru(CLASSES, 3, np.random.default_rng(0).normal(0, 0.7, num_params))


def test_backpropagation_matches_finite_differences(network):
    tokens = np.array([3, 1, END, 6, 5, END, 2, 2, 4, 1, 6, END])
    bounds = np.array([0, 3, 6, 12])
    (gradient,) = network.gradients(tokens, lanes=2, window=6)

    def loss(delta):
        return (
            -Gru(CLASSES, 3, network.vector + delta)
            .log_probabilities(tokens, bounds)
            .sum()
        )

    expected = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert np.allclose(gradient, expected, atol=1e-6)


def test_next_token_probabilities_sum_to_one(network):
    tokens = np.concatenate(
        [[5, 2, next_token, END] for next_token in range(CLASSES[-1])]
    )
    log_probs = network.log_probabilities(tokens, np.arange(0, len(tokens) + 1, 4))
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1)


@pytest.mark.parametrize("lowest", [-128, -1000])
def test_float32_exp_stays_within_error_bound(lowest):
    values = np.linspace(lowest, 0, 200_001, dtype=np.float32)
    actual = gru._fast_shifted_exp(values.copy(), top=values[-1:])
    assert np.abs(actual - np.exp(values.astype(float))).max() < 5e-5


def test_float32_scores_and_gradients_match_float64(network):
    tokens = np.append(np.random.default_rng(2).integers(1, 7, 199), END)
    models = network, Gru(CLASSES, 3, network.vector.astype(np.float32))
    scores = [model.log_probabilities(tokens, np.array([0, 200])) for model in models]
    assert np.allclose(*scores, atol=2e-4)
    assert np.allclose(
        *(next(model.gradients(tokens, 4, 8)) for model in models), atol=2e-3
    )


def test_hidden_state_persists_across_windows_but_not_documents(network, monkeypatch):
    long_doc = np.append(np.random.default_rng(1).integers(1, 7, 50), END)
    standalone_scores = network.log_probabilities(long_doc, np.array([0, 51]))
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 4)
    batch_scores = network.log_probabilities(
        np.append([4, 4, END], long_doc), np.array([0, 3, 54])
    )
    assert np.allclose(batch_scores[3:], standalone_scores)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, season_dir
):
    corpus = queries.read_corpus(spark, season_dir).toArrow()
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in corpus["doc_id"].to_pylist()
    ]
    with duckdb.connect() as conn:
        conn.register("documents", corpus)
        conn.register(
            "folds", pa.table({"doc_id": corpus["doc_id"], "held_out": held_out})
        )
        expected = conn.sql(queries.UNIGRAM_SCORES_SQL).fetchall()
    scored = queries.document_likelihoods(spark, season_dir).toArrow()
    assert_rows_equal(scored.drop_columns(["held_out", "score"]), expected)

    held_out_pdf = scored.filter(scored["held_out"]).to_pandas()
    assert len(held_out_pdf) == sum(held_out)
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.2


def test_learns_word_order_and_joined_counts_match_in_memory_counts(spark):
    phrase = "red green blue white black "
    train_df = documents(
        spark, [(n, phrase * 30 + make_text(20, n % 7)) for n in range(30)]
    )
    eval_df = documents(
        spark,
        enumerate([phrase * 9, "black white blue green red " * 9, make_text(25, 3)]),
    )
    in_memory, joined = (
        sorted(
            to_tuples(
                fit_language_model(
                    train_df, LanguageModelConfig(16, 6, max_in_memory_words)
                ).score(eval_df)
            )
        )
        for max_in_memory_words in (1000, 5)
    )
    assert np.allclose(in_memory, joined)
    (
        (*_, base, score),
        (*_, reversed_base, reversed_score),
        (_, n_tokens, n_known, *_),
    ) = in_memory
    assert (
        base == pytest.approx(reversed_base)
        and score > base / 4 > base > reversed_score
    )
    assert (n_tokens, n_known) == (26, 21)


def test_handles_edge_case_rows(spark):
    model = fit_language_model(
        documents(spark, [(1, "A b"), (1, "A b"), (None, None), (2, "É")])
    )
    rows = [(1, None), (2, ""), (None, "a\tB é"), (3, "É"), (3, "É"), (4, LONG_TEXT)]
    scored = model.score(documents(spark, rows)).toArrow()

    def base_score(*counts):
        return sum(math.log10((count + 1) / (9 + 4 + 1)) for count in counts)

    assert_rows_equal(
        scored.drop_columns("score"),
        [
            (1, 1, 1, base_score(4)),
            (2, 1, 1, base_score(4)),
            (None, 4, 3, base_score(2, 2, 0, 4)),
        ]
        + [(3, 2, 2, base_score(1, 4))] * 2
        + [(4, 60_001, 1, 60_000 * base_score(0) + base_score(4))],
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())
