"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np

from tests.compare import assert_rows_equal
from tests.llm.corpus import table, with_clashing_columns
from wakeline.llm import nn_descent
from wakeline.llm.embedding_dedup import RecallAudit, find_embedding_duplicates
from wakeline.llm.nn_descent import NnDescentConfig, run_nn_descent, seed_graph
from wakeline.operators.components import union_sets
from wakeline.runtime import materialize


def embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )


def make_clustered_vectors(n_clusters, cluster_size, noise_scale, seed):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.standard_normal((n_clusters, 32)), cluster_size, axis=0)
    return (centres + noise_scale * rng.standard_normal(centres.shape)).astype(
        np.float32
    )


def compute_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def brute_force_duplicates(vectors):
    adjacency = compute_adjacency_matrix(vectors)
    component_ids = union_sets(np.arange(len(vectors)), *np.nonzero(adjacency)).tolist()
    return [
        (n, int(edges.sum()), component_ids[n], component_ids[n] == n, 1.0)
        for n, edges in enumerate(adjacency)
    ]


def make_arc_clusters(*cluster_specs):
    """Generate clusters centred on the unit circle from (degrees, size, noise scale) tuples."""
    angles, sizes, noise_scales = zip(*cluster_specs)
    centres = np.zeros((len(cluster_specs), 32))
    centres[:, 0], centres[:, 1] = np.cos(np.radians(angles)), np.sin(
        np.radians(angles)
    )
    noise = np.random.default_rng(0).standard_normal((sum(sizes), 32))
    vectors = (
        np.repeat(centres, sizes, axis=0)
        + np.repeat(noise_scales, sizes)[:, None] * noise
    )
    return vectors.astype(np.float32)


def test_exact_duplicates_pairs_and_large_clusters_match_brute_force(spark):
    cluster_specs = [
        (1500, 1, 0),
        (100, 2, 0.15),
        (5, 20, 0.1),
        (1, 300, 0.05),
        (1, 200, 0.25),
        (1, 400, 0),
    ]
    vectors = np.vstack(
        [make_clustered_vectors(*spec, seed) for seed, spec in enumerate(cluster_specs)]
    )
    vectors = np.random.default_rng(0).permutation(
        np.vstack([vectors, vectors[1800:2300:7]])
    )
    adjacency = compute_adjacency_matrix(vectors)
    component_ids = union_sets(np.arange(len(vectors)), *np.nonzero(adjacency)).tolist()
    assert_rows_equal(
        find_embedding_duplicates(embeddings(spark, enumerate(vectors.tolist()))),
        [
            (n, int(edges.sum()), component_ids[n], component_ids[n] == n, 1.0)
            for n, edges in enumerate(adjacency)
        ],
    )


def test_preserves_edges_between_adjacent_dense_clusters(spark):
    vectors = make_arc_clusters((0, 100, 0.012), (19, 100, 0.012))
    result_df = find_embedding_duplicates(
        embeddings(spark, enumerate(vectors.tolist()))
    )
    assert_rows_equal(result_df, [(n, 199, 0, n == 0, 1.0) for n in range(200)])


def test_bridges_and_partially_connected_multi_tile_clusters_match_brute_force(spark):
    bridged_specs = [(0, 60, 0.002), (22, 1, 0), (46, 60, 0.002)]
    adjacent_specs = [
        (120, 1100, 0.01),
        (148, 1100, 0.01),
        (240, 80, 0.045),
        (268, 40, 0.01),
    ]
    vectors = make_arc_clusters(
        *bridged_specs, *adjacent_specs, (30, 60, 0.1), (140, 60, 0.1)
    )
    vectors = np.vstack([vectors, vectors[::9]])
    # A recall target of 0 makes the audit accept the initial search result unchanged.
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    audit = RecallAudit(target=0)
    assert_rows_equal(
        find_embedding_duplicates(embeddings_df, audit=audit),
        brute_force_duplicates(vectors),
    )


def test_finds_edges_near_threshold_and_reports_recall(spark):
    vectors = make_clustered_vectors(1000, 2, 0.33, seed=1)
    expected_degrees = compute_adjacency_matrix(vectors).sum(axis=1)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(
        embeddings_df, NnDescentConfig(0.9, block_size=32), RecallAudit(queries=2000)
    )
    result_pdf = result_df.orderBy("vec_id").toPandas()
    assert (result_pdf.n_links <= expected_degrees).all()
    recall = result_pdf.n_links.sum() / expected_degrees.sum()
    assert recall >= 0.99 and math.isclose(result_pdf.audited_recall[0], recall)


def test_finds_all_duplicate_pairs_in_dense_region(spark):
    # Each vector in the region has cosine similarity 0.901 to its partner and 0.85 to the rest.
    vector_basis = np.eye(400)
    pair_basis = np.repeat(np.eye(200), 2, axis=0)
    dense_vectors = np.sqrt(
        np.hstack([np.full((400, 1), 0.85), 0.051 * pair_basis, 0.099 * vector_basis])
    )
    random_vectors = np.random.default_rng(0).standard_normal(dense_vectors.shape)
    vectors = np.vstack([dense_vectors, random_vectors]).astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(
        embeddings_df, NnDescentConfig(0.9, neighbours=1, block_size=2)
    )
    assert result_df.first().audited_recall == 1
    assert_rows_equal(result_df, brute_force_duplicates(vectors))


def test_recovers_missed_edges_far_from_audit_sample(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "_SEED_RECALL", 0.01)
    vectors = make_clustered_vectors(300, 2, 0.3, seed=3)
    # Add the negated vectors so that the dataset has zero mean.
    vectors = np.vstack([vectors, -vectors])
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    config = NnDescentConfig(0.9, neighbours=1, block_size=2)
    audit = RecallAudit(queries=50, attempts=1)
    result_df = find_embedding_duplicates(embeddings_df, config, audit)
    assert result_df.first().audited_recall == 1
    assert_rows_equal(result_df, brute_force_duplicates(vectors))


def test_nn_descent_refines_low_recall_seed_graph(spark, monkeypatch):
    monkeypatch.setattr(nn_descent, "_SEED_RECALL", 0.5)
    vectors = make_clustered_vectors(40, 20, 0.15, seed=2)
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float16
    )
    points_df = materialize(
        table(spark, enumerate(map(bytes, unit_vectors)), "node long, unit binary")
    )
    config = NnDescentConfig(0.9, neighbours=4, block_size=6)

    graph_df = seed_graph(points_df, None, config, seed=0)
    assert (
        graph_df.where("cosine >= 0.9").count()
        < 0.6 * compute_adjacency_matrix(vectors).sum()
    )
    refined_df = run_nn_descent(points_df, graph_df, config)
    assert (
        refined_df.where("cosine >= 0.9").count()
        > 0.99 * compute_adjacency_matrix(vectors).sum()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [-1.0, 0.0]),
    ]
    rows += [(10, [1.0, 0.0]), (10, [1.0, 0.0]), (11, [3e30, 0.0]), (12, [1.0, -0.0])]
    rows += [
        (13, [0.91, 0.41]),
        (14, [0.7, 0.7]),
        (30, [0.5] * 5000),
        (31, [0.25] * 5000),
    ]
    assert_rows_equal(
        find_embedding_duplicates(embeddings(spark, rows)).drop("audited_recall"),
        [(n, 0, n, True) for n in (*range(len(invalid_vectors)), None, 20, 21)]
        + [(n, 4, 10, n == 10) for n in (10, 10, 11, 12)]
        + [
            (13, 5, 10, False),
            (14, 1, 10, False),
            (30, 1, 30, True),
            (31, 1, 30, False),
        ],
    )
