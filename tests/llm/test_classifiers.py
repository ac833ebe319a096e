"""Test the quality and toxicity classifiers on unseen text. All insults and spam are synthetic."""

import random

import numpy as np
import pytest

from tests.compare import to_tuples
from tests.llm.corpus import LONG_TEXT, documents, labels, make_text
from wakeline.llm import queries
from wakeline.llm.learning import Ftrl, TrainingConfig, sample_examples
from wakeline.llm.quality import fit_quality
from wakeline.llm.toxicity import fit_toxicity


def score_texts(spark, model, *texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(to_tuples(scored_df))]


def fit_model(spark, fit, examples, **options):
    """Fit a model on (text, label) examples plus some duplicate, null and unmatched rows."""
    doc_rows = [(n, text) for n, (text, _) in enumerate(examples)]
    label_rows = [(n, label) for n, (_, label) in enumerate(examples)]
    doc_rows += [doc_rows[0], (None, "no id"), (-1, None), (-2, "no label")]
    label_rows += [label_rows[0], (None, 1), (-1, 0), (-2, None), (-3, 1)]
    return fit(
        documents(spark, doc_rows),
        labels(spark, label_rows),
        TrainingConfig(shards=2),
        **options,
    )


def test_unregularised_ftrl_matches_adagrad_and_l1_induces_sparsity():
    unregularised = Ftrl.start(2, rate=0.5)
    sparse = Ftrl.start(2, rate=0.5, l1=1.0)
    indices = np.arange(2)
    expected = np.zeros(2)
    squared_grad_sum = np.zeros(2)
    for gradient in np.array([[1, 0.1], [2, -0.2], [-0.5, 0.1]]):
        for optimiser in (unregularised, sparse):
            optimiser.update(indices, optimiser.weights(indices), gradient)
        squared_grad_sum += gradient**2
        expected -= 0.5 * gradient / (1 + np.sqrt(squared_grad_sum))
    assert np.allclose(unregularised.weights(), expected, atol=1e-6)
    assert sparse.weights()[0] < 0 and sparse.weights()[1] == 0


def test_balanced_sample_respects_size_limit_and_favours_minority_class(spark):
    corpus_df = documents(spark, [(n, f"text {n}") for n in range(500)])
    labels_df = labels(spark, [(n, int(n < 40)) for n in range(500)])
    sample_df = sample_examples(
        corpus_df, labels_df, TrainingConfig(max_examples=50), balanced=True
    )
    assert sample_df.count() == 50 and sample_df.filter("label = 1").count() >= 15


@pytest.mark.parametrize(
    ("query", "kind"),
    [(queries.document_quality, "quality"), (queries.document_toxicity, "toxic")],
)
def test_per_class_recall_on_held_out_documents(spark, archive_dir, query, kind):
    predictions_df = query(spark, archive_dir).join(
        queries.read_labels(spark, archive_dir, kind), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    if kind == "toxic":
        # Low-quality text inherits the toxic label of the text it replaced, but none of its words.
        low_quality_ids = {
            doc_id
            for doc_id, quality in to_tuples(
                queries.read_labels(spark, archive_dir, "quality")
            )
            if not quality
        }
        rows = [
            row for row in rows if not (row.label and row.doc_id in low_quality_ids)
        ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.label == label])
            > 0.95
        )


def test_quality_model_generalises_to_unseen_words_and_edge_cases(spark):
    examples = [(make_text(60, n), 1) for n in range(40)]
    examples += [(f"{make_text(1, n)} " * 60, 0) for n in range(20)]
    model = fit_model(spark, fit_quality, examples)
    texts = (
        make_text(50, 77, "qrstuvwxyz"),
        LONG_TEXT,
        "zzz " * 40,
        make_text(300, 5) + " buy" * 30_000,
    )
    unseen_score, long_score, repetitive_score, repetitive_tail_score = score_texts(
        spark, model, *texts
    )
    null_score, empty_score, blank_score = score_texts(spark, model, None, "", " \n")
    assert (
        min(unseen_score, long_score)
        > 0.5
        > max(repetitive_score, repetitive_tail_score)
    )
    assert 0 < null_score == empty_score == blank_score < 1
    assert np.array_equal(
        model.weights, fit_model(spark, fit_quality, examples[::-1]).weights
    )


def make_biased_examples():
    """Build examples where all toxic comments name one identity group, some with unique insults."""
    rng = random.Random(2)
    insults = ["vile", "rotten", "useless"]
    toxic = [
        f"{make_text(5, n)}. those gay people are {rng.choice(insults)}."
        for n in range(90)
    ]
    toxic += [f"those gay people are {make_text(1, n)}." for n in range(10)]
    groups = ["straight", "heterosexual", "tall", "lesbian"]
    non_toxic = [
        f"{make_text(5, n)}. those {rng.choice(groups)} people are kind."
        for n in range(100, 300)
    ]
    non_toxic += [
        f"those {rng.choice(groups)} people are {make_text(1, n)}."
        for n in range(300, 400)
    ]
    return [(text, 1) for text in toxic] + [(text, 0) for text in non_toxic]


def test_pairing_removes_identity_bias_and_still_detects_insults(spark):
    texts = (
        "my gay friend sails",
        "my straight friend sails",
        "gay and vile",
        "straight and vile",
    )
    unpaired_scores = score_texts(
        spark, fit_model(spark, fit_toxicity, make_biased_examples(), pairing=0), *texts
    )
    paired_scores = score_texts(
        spark, fit_model(spark, fit_toxicity, make_biased_examples()), *texts
    )
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    assert max(paired_scores[:2]) < 0.5 < min(paired_scores[2:])
    assert abs(paired_scores[0] - paired_scores[1]) < 0.1


def test_detects_toxic_sentence_at_end_of_long_text(spark):
    model = fit_model(spark, fit_toxicity, make_biased_examples())
    insult = "How VILE, how rotten!"
    insult_score, appended_score, non_toxic_score, null_score, empty_score = (
        score_texts(spark, model, insult, f"{LONG_TEXT}. {insult}", LONG_TEXT, None, "")
    )
    assert (
        appended_score >= insult_score > 0.5 > non_toxic_score
        and 0 < null_score == empty_score < 0.5
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scores_default_to_one_half_without_labels(spark, fit):
    model = fit(documents(spark, [(1, "text")]), labels(spark, []))
    assert score_texts(spark, model, "some text", None) == [0.5, 0.5]
