"""Find near-duplicate embeddings by thresholding a neighbour graph built with NN-descent.

Identical vectors are deduplicated into one point. Edges are verified in double precision, so there
are no false positives. Where neighbour lists are full, all links between the surrounding *dense
cluster* and any other point are computed exactly. Recall is then audited by brute-force search on
a sample of points. If it is too low, the graph is seeded more widely and refined again. If that
does not help, the search falls back to exact comparison, first in the regions around the misses
and finally over all points, so every result meets the recall target.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.crowds import (
    TILE_SIDE,
    cosine_similarities,
    dot,
    compute_link_mask,
    count_dense_cluster_links,
)
from wakeline.llm.linking import find_connected_components
from wakeline.llm.nn_descent import NnDescentConfig, run_nn_descent, seed_graph
from wakeline.llm.words import segments_to_binary, lengths_to_offsets, owners
from wakeline.runtime import materialize, scratch_scope


class RecallAudit(NamedTuple):
    """Audit settings: recall is measured on ``queries`` sampled points and must reach ``target``.

    NN-descent runs up to ``attempts`` times, doubling its search width each time, before falling
    back to exact comparison.
    """

    queries: int = 1000
    target: float = 0.99
    attempts: int = 3


def find_embedding_duplicates(
    embeddings: DataFrame,
    config: NnDescentConfig = NnDescentConfig(0.9),
    audit: RecallAudit = RecallAudit(),
) -> DataFrame:
    """Group vectors into connected components, linked by cosine similarity >= ``config.threshold``.

    Reads ``vec_id`` and ``embedding``. Returns one row per input row: ``vec_id``, ``n_links`` (the
    number of other rows directly linked), ``component_id`` (the smallest id in the component),
    ``kept`` (whether the row has that id) and ``audited_recall`` (the mean fraction of true links
    found for the audited points).

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Neither
    does a row with a null id, which is kept with a null component. Vectors of different dimensions
    are never linked, and identical vectors always are. Rows that share an id count as separate
    links but belong to one component. Empty input returns an empty result.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).withColumn("norm", F.sqrt(dot("vector", "vector")))
    is_valid = F.expr(
        "(norm > 0 AND norm < double('inf') AND vec_id IS NOT NULL) IS TRUE"
    )
    with scratch_scope(embeddings.sparkSession) as keep:
        points = materialize(_deduplicate_points(vectors.filter(is_valid)))
        link_counts, recall = _search_with_recall_audit(points, config, audit)
        point_stats = points.join(
            _compute_degrees(link_counts), "node", "left"
        ).selectExpr(
            "vector", "first_id", "copies - 1 + coalesce(linked, 0) AS n_links"
        )
        row_stats = materialize(
            vectors.filter(is_valid)
            .join(materialize(point_stats), "vector")
            .select("vec_id", "first_id", "n_links")
            .union(vectors.filter(~is_valid).selectExpr("vec_id", "vec_id", "0"))
        )
        edges = link_counts.select("a", "b").union(
            row_stats.select("vec_id", "first_id")
        )
        components = find_connected_components(edges).toDF("vec_id", "component")
        return keep(
            row_stats.join(components, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "n_links",
                "coalesce(component, vec_id) AS component_id",
                "component IS NULL AS kept",
            )
            .withColumn("audited_recall", F.lit(recall))
        )


def _search_with_recall_audit(
    points: DataFrame, config: NnDescentConfig, audit: RecallAudit
) -> tuple[DataFrame, float]:
    """Return the link counts and recall of the cheapest search that meets the audit target."""
    threshold, graph = config.threshold, None
    expected = _brute_force_sample_links(
        points, threshold, audit.queries, F.xxhash64("vector")
    )
    for attempt in range(audit.attempts):
        graph = run_nn_descent(
            points, seed_graph(points, graph, config, attempt, 2**attempt), config
        )
        links = materialize(_verify_links(graph, points, config))
        clusters = _find_dense_clusters(graph, links)
        link_counts = _count_links(links, clusters, points, threshold)
        if (recall := _compute_mean_recall(expected, link_counts)) >= audit.target:
            return link_counts, recall

    incomplete_points = points.join(
        _compute_node_recall(expected, link_counts).filter("share < 1"),
        "node",
        "left_semi",
    )
    regions = _cluster_around_centres(incomplete_points, points, threshold)
    clusters = materialize(regions.union(clusters.join(regions, "node", "left_anti")))
    link_counts = _count_links(links, clusters, points, threshold)
    # The regions were chosen from the first sample, so an unbiased audit needs a new sample.
    expected = _brute_force_sample_links(
        points, threshold, audit.queries, F.xxhash64(F.lit(1), "vector")
    )
    if (recall := _compute_mean_recall(expected, link_counts)) >= audit.target:
        return link_counts, recall

    clusters_by_dim = points.selectExpr("node", "bigint(size(vector)) AS crowd")
    link_counts = _count_links(links, materialize(clusters_by_dim), points, threshold)
    return link_counts, _compute_mean_recall(expected, link_counts)


def _compute_node_recall(expected: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Compute the fraction (``share``) of true links found for each audited ``node``."""
    audited = expected.join(_compute_degrees(link_counts), "node", "left")
    return audited.selectExpr("node", "coalesce(linked, 0) / expected AS share")


def _compute_mean_recall(expected: DataFrame, link_counts: DataFrame) -> float:
    return (
        _compute_node_recall(expected, link_counts)
        .agg(F.coalesce(F.avg("share"), F.lit(1.0)))
        .first()[0]
    )


def _cluster_around_centres(
    centres: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Cluster the points within twice the threshold angle of a small set of audited ``centres``."""
    queries = centres.select("node", "vector", "norm")
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries.toArrow())
    min_similarity = 2 * max(threshold, 0) ** 2 - 1

    def assign_clusters(batches):
        for batch in batches:
            for start in range(0, len(batch), TILE_SIDE):
                block = pa.table(batch[start : start + TILE_SIDE])
                in_range = (
                    cosine_similarities(broadcast_queries.value, block)
                    >= min_similarity
                )
                first_centre = broadcast_queries.value["node"].take(
                    in_range.argmax(axis=0)
                )
                assignments = pa.table({"node": block["node"], "crowd": first_centre})
                yield from assignments.filter(in_range.any(axis=0)).to_batches()

    return materialize(
        points.select(queries.columns).mapInArrow(
            assign_clusters, "node long, crowd long"
        )
    )


def _deduplicate_points(vectors: DataFrame) -> DataFrame:
    def add_unit_vectors(batches):
        for batch in batches:
            offsets = lengths_to_offsets(pc.list_value_length(batch["vector"]))
            unit_vectors = (
                np.asarray(batch["vector"].flatten())
                / np.asarray(batch["norm"])[owners(offsets)]
            )
            yield batch.append_column(
                "unit", segments_to_binary(unit_vectors.astype(np.float16), offsets)
            )

    deduplicated = vectors.groupBy("vector", "norm").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    schema = (
        "vector array<double>, norm double, first_id long, copies long, unit binary"
    )
    return deduplicated.mapInArrow(add_unit_vectors, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _verify_links(
    graph: DataFrame, points: DataFrame, config: NnDescentConfig
) -> DataFrame:
    """Return each verified link once, with both endpoints' ``node``, ``first_id``, ``copies``."""
    pairs = graph.filter(F.col("cosine") >= config.floor).selectExpr(
        "least(node, other) AS node_a", "greatest(node, other) AS node_b"
    )
    a, b = (
        points.select(
            "node", F.struct("node", "first_id", "copies"), "vector", "norm"
        ).toDF(f"node_{endpoint}", endpoint, f"vector_{endpoint}", f"norm_{endpoint}")
        for endpoint in "ab"
    )
    cosine = dot("vector_a", "vector_b") / (F.col("norm_a") * F.col("norm_b"))
    joined = pairs.distinct().join(a, "node_a").join(b, "node_b")
    return joined.filter(cosine >= config.threshold).select("a", "b")


def _find_dense_clusters(graph: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a cluster (``crowd``) to nodes with full neighbour lists and nodes linked to them."""
    saturated = graph.filter("full AND place = 1").selectExpr("node", "node AS crowd")
    if saturated.isEmpty():
        return saturated
    directed_edges = links.selectExpr(
        "stack(2, a.node, b.node, b.node, a.node) AS (node, other)"
    )
    components = find_connected_components(
        directed_edges.join(saturated, "node").selectExpr("node AS a", "other AS b")
    )
    assignments = saturated.union(components).union(
        components.select("component", "component")
    )
    return materialize(assignments.groupBy("node").agg(F.min("crowd").alias("crowd")))


def _count_links(
    links: DataFrame, clusters: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Materialize counts of all links of ``clusters``, plus the ``links`` among other points."""
    directed_edges = links.selectExpr(
        "stack(2, a, b, b, a) AS (own, other)"
    ).selectExpr(
        "own.node AS node",
        "other.node AS other",
        "other.copies AS linked",
        "own.first_id AS a",
        "other.first_id AS b",
    )
    if clusters.isEmpty():
        return materialize(directed_edges.drop("other"))
    for endpoint in ("node", "other"):
        directed_edges = directed_edges.join(
            clusters.select(F.col("node").alias(endpoint)), endpoint, "left_anti"
        )
    with scratch_scope(points.sparkSession) as keep:
        return keep(
            directed_edges.drop("other").unionByName(
                count_dense_cluster_links(clusters, points, threshold)
            )
        )


def _compute_degrees(link_counts: DataFrame) -> DataFrame:
    """Count the rows of other points that each ``node`` is ``linked`` to."""
    return link_counts.groupBy("node").agg(F.sum("linked").alias("linked"))


def _brute_force_sample_links(
    points: DataFrame, threshold: float, sample_size: int, sample_order: Column
) -> DataFrame:
    """Count the ``expected`` links of a sample of points with a full scan.

    Samples the first ``sample_size`` points by ``sample_order``. Points with no links are omitted.
    """
    queries = (
        points.orderBy(sample_order).limit(sample_size).select("node", "vector", "norm")
    )
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries.toArrow())

    def count_partition_links(batches):
        counts = np.zeros(len(broadcast_queries.value), np.int64)
        for batch in batches:
            for start in range(0, len(batch), TILE_SIDE):
                block = pa.table(batch[start : start + TILE_SIDE])
                counts += (
                    compute_link_mask(broadcast_queries.value, block, threshold)
                    @ block["copies"].to_numpy()
                )
        counts_table = pa.table(
            {"node": broadcast_queries.value["node"], "expected": counts}
        )
        yield from counts_table.filter(counts > 0).to_batches()

    partial_counts = points.drop("unit").mapInArrow(
        count_partition_links, "node long, expected long"
    )
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("expected").alias("expected"))
    )
