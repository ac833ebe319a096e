"""Test near-duplicate detection against a brute-force comparison of all pairs."""

import random
import re
import string
from itertools import combinations

import pytest

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import LONG_TEXT, documents, replace_words, make_text, table
from wakeline.llm import queries
from wakeline.llm.linking import find_connected_components
from wakeline.llm.lsh_forest import LshForest, find_candidate_edges, compute_signatures
from wakeline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from wakeline.runtime import BROADCAST_ROWS_SETTING, materialize, settings

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def brute_force_duplicates(rows, threshold_pct):
    hashes = {doc_id: frozenset(map(hash, shingles(text))) for doc_id, text in rows}

    def is_similar(a, b):
        overlap = (
            len(a & b)
            if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            else 0
        )
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    component_ids = find_reference_components(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if is_similar(hashes[a], hashes[b])
        ],
    )
    return [
        (n, len(hashes[n]), component_ids[n], component_ids[n] == n) for n in hashes
    ]


def test_query_matches_brute_force(spark, season_dir):
    rows = to_tuples(queries.read_corpus(spark, season_dir).select("doc_id", "text"))
    assert_rows_equal(
        queries.near_duplicate_documents(spark, season_dir),
        brute_force_duplicates(rows, 85),
    )


def test_large_clusters_match_brute_force(spark):
    rng = random.Random(1)
    base_text = make_text(200, 1)
    chain_words = make_text(900, 2).split()
    texts = [
        replace_words(base_text, *rng.sample(range(200), n % 5), mark=n)
        for n in range(300)
    ]
    # Add a chain of overlapping texts with disjoint endpoints, and many otherwise unrelated
    # texts that share one passage.
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 12)]
    texts += [f"{make_text(150, 3)} {make_text(18, 100 + n)}" for n in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    with settings(spark, {BROADCAST_ROWS_SETTING: 0}):
        result_df = find_near_duplicates(
            documents(spark, rows), 0.85, LshForest(region_size=4), block_size=16
        )
    assert_rows_equal(result_df, brute_force_duplicates(rows, 85))


def test_handles_edge_case_rows(spark):
    boundary_text = make_text(24, 5)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, ""),
            (None, boundary_text),
            (None, boundary_text),
        ],
        *[(5, "One  Two"), (6, "one\ntwo"), (7, "one two three"), (8, "É"), (9, "é")],
        *[
            (10, LONG_TEXT),
            (11, replace_words(LONG_TEXT, 59_000)),
            (12, LONG_TEXT[:200_000]),
        ],
        # Sharing 17 of 20 shingles gives a Jaccard similarity exactly at the 0.85 threshold.
        *[
            (13, boundary_text),
            (14, " ".join(boundary_text.split()[:21])),
            (-3, "twice"),
            (-3, "twice"),
        ],
    ]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), 0.85),
        [
            (doc_id, len(shingles(text)), component_id, component_id == doc_id)
            for doc_id, text in rows
            for component_id in [{6: 5, 11: 10, 14: 13}.get(doc_id, doc_id)]
        ],
    )


def test_deduplication_keeps_all_columns_and_one_row_per_cluster(spark):
    text = make_text(100, 1)
    rows = [
        (2, text),
        (2, text),
        (5, replace_words(text, 50)),
        (7, make_text(100, 2)),
        (None, text),
        (8, None),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (7,), (8,), (None,)])


def test_candidate_clusters_are_independent_of_partitioning_and_batch_size(spark):
    rows = [
        (n, replace_words(make_text(60, n // 3), n % 3 * 20 + 5)) for n in range(90)
    ]
    forest = LshForest(trees=2, region_size=3)
    signatures_df = materialize(compute_signatures(documents(spark, rows), forest))

    def find_clusters(num_partitions, batch_size):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
        }
        with settings(spark, conf):
            return find_reference_components(
                range(90),
                to_tuples(
                    find_candidate_edges(signatures_df, forest, 0.7).drop("depth")
                ),
            )

    baseline = find_clusters(1, 10_000)
    assert 30 < len(set(baseline.values())) < 90
    assert find_clusters(45, 3) == find_clusters(9, 5) == baseline


@pytest.mark.parametrize("shape", ["path", "hub"])
def test_connected_components_span_multiple_batches(spark, shape):
    nodes = random.Random(3).sample(range(-200, 200), 400)
    edges = (
        zip(nodes, nodes[1:]) if shape == "path" else ((199, node) for node in nodes)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        components_df = find_connected_components(table(spark, edges, "a long, b long"))
    assert_rows_equal(components_df, [(node, -200) for node in range(-199, 200)])
