"""Test source mixing against expected targets and a reference fair queueing calculation."""

from collections import Counter, defaultdict

import pytest

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import LONG_TEXT, documents, make_text, table
from wakeline.llm import queries
from wakeline.llm.mixing import assign_cyclic_weights, mix_sources
from wakeline.runtime import settings


def weights(spark, *rows):
    return table(spark, rows, "source string, weight double")


def compute_expected_targets(sizes, source_weights, budget, epochs):
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            source_weights[source] for source in uncapped
        )
        capped = {
            s: epochs * sizes[s]
            for s in uncapped
            if scale * source_weights[s] > epochs * sizes[s]
        }
        targets |= capped or {
            source: scale * source_weights[source] for source in uncapped
        }
    return targets


def test_query_approximates_redistributed_targets(spark, season_dir):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, season_dir).collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows)
        for source, rows in sorted(by_source.items())
    }
    source_weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sizes)}
    targets = compute_expected_targets(
        sizes, source_weights, 1.5 * sum(sizes.values()), 2
    )

    assert any(targets[source] == 2 * sizes[source] for source in sizes)
    for source, rows in by_source.items():
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            row.size for row in rows
        )


def test_draws_are_scheduled_by_finish_time_until_budget_is_exhausted(spark):
    rows = [
        (n, make_text(1 + n % 9, n), "hot" if n % 3 else "cold") for n in range(240)
    ]
    weights_df = weights(spark, ("hot", 1.0), ("cold", 1.0))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        mix = mix_sources(documents(spark, rows), weights_df, max_epochs=3)
    draws = mix.draws.join(mix.sizes, "row").orderBy("position").collect()

    budget = sum(len(text.split()) for _, text, _ in rows)
    words_drawn = Counter()
    for draw in draws:
        words_drawn[draw.source] += draw.size
        assert draw.finish_time == pytest.approx(
            words_drawn[draw.source] / (budget / 2)
        )
        assert abs(words_drawn["hot"] - words_drawn["cold"]) <= 9
    assert [draw.position for draw in draws] == list(range(1, len(draws) + 1))
    assert budget - 9 < words_drawn.total() <= budget
    assert Counter(draw.epoch for draw in draws if draw.source == "cold")[1] == 80

    rerun_mix = mix_sources(
        documents(spark, rows[::-1]).repartition(5), weights_df, max_epochs=3
    )
    drawn_ids = [draw.doc_id for draw in draws]
    assert (
        [row.doc_id for row in rerun_mix.rows().collect()]
        == drawn_ids
        != sorted(drawn_ids)
    )


def test_handles_edge_case_rows(spark):
    included = [
        (1, None, "a"),
        (2, LONG_TEXT, "a"),
        (None, "x\ty\xa0z", None),
        *[(3, "one", "a")] * 2,
    ]
    excluded = [(4, "", "blank"), (5, "no weight", "b"), (6, "zero weight", "c")]
    corpus_df = documents(spark, included + excluded)
    weights_df = weights(
        spark,
        ("a", 1.0),
        ("a", 2.0),
        (None, 1.0),
        ("blank", 5.0),
        ("c", 0.0),
        ("b", None),
    )
    mix = mix_sources(corpus_df, weights_df, budget_share=9, max_epochs=2)
    assert_rows_equal(
        mix.summary().drop("source"),
        [
            (1, 0, 60_002, 120_004.0, 0),
            (2, 60_000, 60_002, 120_004.0, 120_000),
            *[(3, 1, 60_002, 120_004.0, 2)] * 2,
            (None, 2, 2, 4.0, 4),
            *[(4, 0, 0, 0.0, 0), (5, 2, 2, 0.0, 0), (6, 2, 2, 0.0, 0)],
        ],
    )
    mixed_df = mix.rows()
    assert mixed_df.columns == corpus_df.columns
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), included * 2)


def test_weights_cycle_by_code_point_with_null_last(spark):
    corpus_df = documents(
        spark, [(1, "", source) for source in (None, "é", "a", "Z", "a")]
    )
    assert dict(to_tuples(assign_cyclic_weights(corpus_df, (3, 1, 2)))) == {
        "Z": 3,
        "a": 1,
        "é": 2,
        None: 3,
    }
