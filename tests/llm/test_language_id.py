"""Test forward-backward against brute-force enumeration and the tagger on unseen texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, labels, make_text
from wakeline.llm import queries
from wakeline.llm.crf import forward_backward
from wakeline.llm.language_id import fit_language_tagger

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"north": "aeiknstuv", "south": "aeimñorsé"}


@pytest.fixture(scope="module")
def tagger(spark):
    languages = list(ALPHABETS) * 30
    rows = [(n, make_text(80, n, ALPHABETS[lang])) for n, lang in enumerate(languages)]
    edge_case_rows = [rows[0], (None, "x"), (100, None), (101, "x")]
    edge_case_labels = [(100, "north"), (101, None)]
    labels_df = labels(
        spark, [*enumerate(languages), *edge_case_labels, (None, "west")], "string"
    )
    return fit_language_tagger(documents(spark, rows + edge_case_rows), labels_df)


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 8, 9])
    emissions = rng.normal(0, 2, (9, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        idx = np.arange(start, end)
        weights = np.exp(
            [emissions[idx, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[idx, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, bounds)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_accuracy_on_held_out_documents(spark, season_dir):
    tagged_df = queries.document_languages(spark, season_dir)
    rows = (
        tagged_df.join(queries.read_corpus(spark, season_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_detects_language_switch_at_exact_word(spark, tagger):
    north = "kantu vikun tuvak 42 is kutev nuvik"
    south = "moñé rémoñ ñorém is émoro roñom"
    docs_df = documents(spark, [(1, f"{north} {south} {north}")])
    (spans,) = docs_df.select(tagger.spans("text")).first()
    assert [span[:3] for span in spans] == [
        ("north", 0, 7),
        ("south", 7, 6),
        ("north", 13, 7),
    ]
    assert (
        tagger.transitions.diagonal().min()
        > np.fliplr(tagger.transitions).diagonal().max()
    )


def test_handles_edge_case_rows(spark, tagger):
    mostly_south = f"{make_text(20_000, 1, ALPHABETS['north'])} {make_text(30_000, 2, ALPHABETS['south'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 7 !"),
        (4, mostly_south),
        *[(None, "KANTUV")] * 2,
    ]
    result_df = documents(spark, rows).select(
        "doc_id", tagger.identify("text").alias("found")
    )
    assert tagger.languages == ("north", "south")
    assert_rows_equal(
        result_df.selectExpr("doc_id", "found.lang", "round(found.score, 1)"),
        [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (4, "south", 0.6),
            *[(None, "north", 1.0)] * 2,
        ],
    )
    assert_rows_equal(
        documents(spark, rows[:2]).select(tagger.spans("text")), [([],), ([],)]
    )


def test_language_is_undetermined_without_training_labels(spark):
    corpus_df = documents(spark, [(1, "words")])
    untrained_tagger = fit_language_tagger(corpus_df, labels(spark, [], "string"))
    assert corpus_df.select(untrained_tagger.identify("text")).first()[0].lang == "und"
