"""Near-duplicate detection: LSH forest candidates, verified against full shingle sets.

1. Documents with identical shingle sets are deduplicated, so exact copies add no further work.
2. The rest are grouped into *families*, the connected components of the LSH candidate graph.
3. Within a family, exact Jaccard similarity is computed one block of sets at a time. Each block
   emits only a spanning forest of its links, never all matching pairs.
4. If a family spans several blocks, its most representative member, the *anchor*, is replicated
   to each. Members not connected to the anchor in their block are then compared with the whole
   family, unless they have too many exclusive shingles to match any other member.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.linking import (
    find_connected_components,
    deduplicate_by_key,
    replicate_into_tiles,
)
from wakeline.llm.lsh_forest import LshForest, find_candidate_edges, compute_signatures
from wakeline.llm.shingles import pairwise_intersection_sizes, shingle_sets
from wakeline.llm.words import owners, string_buffers, slice_batches
from wakeline.operators.components import union_sets
from wakeline.operators.groups import group_starts, map_groups
from wakeline.runtime import broadcast_if_small, materialize, scratch_scope

_SHINGLES_PER_BLOCK = 500_000


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    forest: LshForest = LshForest(),
    block_size: int = 256,
) -> DataFrame:
    """Find connected components of documents linked by a Jaccard index of at least ``similarity``.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the component's minimum id) and ``kept`` (whether the row has that id). A task
    compares about ``block_size`` documents at once, fewer if they are long; results are unaffected.

    Texts are not truncated. A text that is null or has no words matches nothing. A row with a null
    id also matches nothing and is kept with a null component. Rows that share an id count as one
    document, linked through any of their texts. The threshold is inclusive. Empty input produces
    empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with scratch_scope(documents.sparkSession) as retain:
        signatures = materialize(compute_signatures(texts, forest))
        is_linkable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_signatures = materialize(
            signatures.filter(is_linkable)
            .groupBy("digest", "n_shingles", "signature", "sketch")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        threshold = Fraction(similarity).limit_denominator()
        link_finder = _ExactLinkFinder(threshold, forest.shingle_words, block_size)
        links = link_finder.among(
            find_candidate_edges(distinct_signatures, forest, similarity),
            distinct_signatures,
            texts,
        )
        duplicate_links = (
            signatures.filter(is_linkable)
            .selectExpr("digest", "doc_id AS a")
            .join(distinct_signatures.selectExpr("digest", "doc_id AS b"), "digest")
        )
        components = find_connected_components(
            links.union(duplicate_links.select("a", "b"))
        ).toDF("doc_id", "component")
        return retain(
            signatures.join(components, "doc_id", "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, doc_id) AS component_id",
                "component IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, forest: LshForest = LshForest()
) -> DataFrame:
    """Return the rows :func:`find_near_duplicates` keeps, with all columns, deduplicated by id."""
    with scratch_scope(documents.sparkSession) as retain:
        results = find_near_duplicates(documents, similarity, forest).filter(
            "doc_id IS NOT NULL"
        )
        dropped_ids = retain(results.filter("NOT kept").select("doc_id"))
        id_counts = results.filter("kept").groupBy("doc_id").count()
        duplicate_ids = retain(id_counts.filter("count > 1").select("doc_id"))
    join_condition = documents["doc_id"] == dropped_ids["doc_id"]
    remaining = documents.join(
        broadcast_if_small(dropped_ids), join_condition, "left_anti"
    )
    return deduplicate_by_key(remaining, [documents["doc_id"]], duplicate_ids)


@dataclass(frozen=True)
class _ExactLinkFinder:
    """Finds edges that preserve the connected components of each family's similarity graph."""

    similarity: Fraction
    shingle_words: int
    block_size: int

    def among(
        self, candidate_edges: DataFrame, sizes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        members = materialize(self._members(candidate_edges, sizes))
        sets = materialize(_with_shingle_sets(members, texts, self.shingle_words))
        hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        blocks = sets.withColumn(
            "block",
            F.explode(F.when(F.col("anchor"), all_blocks).otherwise(hashed_block)),
        )
        components = materialize(
            _find_block_components(blocks, ["family", "block"], self.similarity)
        )
        unanchored = materialize(
            components.filter("blocks > 1 AND NOT anchored").select("family", "doc_id")
        )
        if not unanchored.isEmpty():
            components = components.union(self._across_blocks(sets, unanchored))
        return components.selectExpr("doc_id AS a", "root AS b")

    def _load(self) -> Column:
        return F.greatest(
            F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / self.block_size)
        )

    def _members(self, candidate_edges: DataFrame, sizes: DataFrame) -> DataFrame:
        """Return each candidate's ``family``, its number of ``blocks`` and an ``anchor`` flag."""
        edges = materialize(
            candidate_edges.groupBy("doc_id", "neighbour").agg(
                F.sum("depth").alias("depth")
            )
        )
        families = find_connected_components(
            edges.selectExpr("doc_id AS a", "neighbour AS b")
        )
        members = materialize(
            edges.groupBy("doc_id")
            .agg(F.sum("depth").alias("depth"))
            .join(
                sizes.groupBy("doc_id").agg(F.sum(self._load()).alias("load")), "doc_id"
            )
            .join(families.toDF("doc_id", "family"), "doc_id", "left")
            .withColumn("family", F.coalesce("family", "doc_id"))
        )
        # Choose the anchor by depth: an original shares the longest LSH prefixes with its variants.
        family_stats = members.groupBy("family").agg(
            F.ceil(F.sum("load")).alias("blocks"),
            F.max(F.struct("depth", "doc_id"))["doc_id"].alias("anchor"),
        )
        return members.join(materialize(family_stats), "family").selectExpr(
            "doc_id", "family", "blocks", "doc_id = anchor AS anchor"
        )

    def _across_blocks(self, sets: DataFrame, unanchored: DataFrame) -> DataFrame:
        """Compare members that are not connected to their anchor with their entire family."""
        affected_sets = sets.join(
            unanchored.select("family").distinct(), "family", "left_semi"
        )
        shared_count = F.col("n_shingles") - F.coalesce("private", F.lit(0))
        scaled_min_overlap = F.col("n_shingles") * self.similarity.numerator
        candidates = materialize(
            affected_sets.join(
                _count_exclusive_shingles(affected_sets),
                _shingle_set_key() == F.col("owner"),
                "left",
            )
            .filter(shared_count * self.similarity.denominator >= scaled_min_overlap)
            .join(
                unanchored.selectExpr("doc_id", "true AS probe").distinct(),
                "doc_id",
                "left",
            )
            .select(*sets.columns, "probe")
        )
        tiled = replicate_into_tiles(candidates, "family", "doc_id", self._load())
        return _find_block_components(
            tiled, ["family", "down", "across"], self.similarity
        )


def _with_shingle_sets(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    def compute_shingles(batches):
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            serialized = pa.array(
                [shingles.tobytes() for shingles in sets], pa.binary()
            )
            yield batch.drop_columns("text").append_column("shingles", serialized)

    schema = "doc_id long, family long, blocks long, anchor boolean, shingles binary"
    sets = texts.join(broadcast_if_small(members), "doc_id").mapInArrow(
        compute_shingles, schema
    )
    with_counts = sets.distinct().withColumn(
        "n_shingles", F.expr("length(shingles) DIV 8")
    )
    return with_counts.filter("n_shingles > 0")


def _find_block_components(
    sets: DataFrame, block_keys: list[str], similarity: Fraction
) -> DataFrame:
    """Return each row's component ``root`` within its block and whether it is ``anchored``."""

    def find_roots(block_sets: list[np.ndarray]) -> np.ndarray:
        intersections = pairwise_intersection_sizes(block_sets)
        unions = (
            intersections.diagonal() + intersections.diagonal()[:, None] - intersections
        )
        is_linked = (
            intersections * similarity.denominator >= unions * similarity.numerator
        )
        return union_sets(np.arange(len(block_sets)), *np.nonzero(is_linked))

    def label_components(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        data, offsets = string_buffers(table["shingles"].combine_chunks())
        shingles = np.split(data.view(np.uint64), offsets[1:-1] // 8)
        block_ranges = pairwise([*group_starts(group_ids), len(table)])
        roots = np.concatenate(
            [start + find_roots(shingles[start:end]) for start, end in block_ranges]
        )
        return (
            table.select(["family", "blocks", "doc_id"])
            .append_column("root", table["doc_id"].take(roots))
            .append_column(
                "anchored", [np.isin(roots, roots[table["anchor"].to_numpy()])]
            )
        )

    schema = "family long, blocks long, doc_id long, root long, anchored boolean"
    return map_groups(sets, block_keys, [], label_components, schema)


def _shingle_set_key() -> Column:
    return F.xxhash64("doc_id", "shingles")


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Count the shingles of each set (``owner``) that occur in no other set of its family."""

    def count_per_batch(batches):
        for batch in filter(len, batches):
            data, offsets = string_buffers(batch["shingles"])
            exploded = pa.table(
                batch.select(["family", "owner"]).take(owners(offsets // 8))
            )
            exploded = exploded.append_column("shingle", [data.view(np.int64)])
            groups = exploded.group_by(["family", "shingle"], use_threads=False)
            yield from groups.aggregate(
                [("owner", "min"), ("owner", "count")]
            ).to_batches()

    schema = "family long, shingle long, owner_min long, owner_count long"
    return (
        sets.select("family", _shingle_set_key().alias("owner"), "shingles")
        .mapInArrow(count_per_batch, schema)
        .groupBy("family", "shingle")
        .agg(F.min("owner_min").alias("owner"), F.sum("owner_count").alias("owners"))
        .filter("owners = 1")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
