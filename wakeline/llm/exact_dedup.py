"""Exact deduplication: find candidates with a cuckoo-filter index, then verify them by content.

A text whose digest was never an index hit is guaranteed to be unique. Only the remaining texts are
grouped by digest and compared in full, so neither a false positive nor a hash collision can merge
two different texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.digest_index import DigestIndex, index_key, text_digest
from wakeline.runtime import broadcast_if_small, materialize, scratch_scope


def compute_digests(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``digest`` of ``text``, as input for a :class:`DigestIndex`."""
    return documents.select("doc_id", text_digest(F.col("text")).alias("digest"))


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group rows with identical ``text`` and mark the one with the largest ``doc_id`` as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``digest``. Texts are compared in full without normalization, and null is treated as empty. A
    null id ranks lowest. If several rows share the largest id, they all count towards the group
    size and exactly one is kept. Empty input returns an empty result.
    """
    spark = documents.sparkSession
    with scratch_scope(spark) as keep:
        digests = materialize(compute_digests(documents))
        hits = _materialize_hits(DigestIndex.empty(spark).insert(digests)[1])
        unique = digests.join(
            hits, index_key(F.col("digest")) == hits["key"], "left_anti"
        )
        candidates = materialize(
            _join_index_hits(documents, hits, "left_semi").select(
                F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias(
                    "rank"
                ),
                *_dedup_key_columns(),
            )
        )
        groups = candidates.groupBy("digest", "content").agg(
            F.max("rank").alias("best"), F.count("*").alias("group_size")
        )
        # Both sides are materialized, so Spark can split partitions skewed by a very common text.
        verified = candidates.join(
            materialize(groups), ["digest", "content"]
        ).selectExpr(
            "rank.doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "rank = best AS kept",
            "digest",
        )
        return keep(
            verified.union(unique.selectExpr("doc_id", "doc_id", "1", "true", "digest"))
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    spark = documents.sparkSession
    with scratch_scope(spark) as keep:
        hits = broadcast_if_small(
            keep(DigestIndex.empty(spark).insert(compute_digests(documents))[1])
        )
    deduplicated = (
        _join_index_hits(documents, hits, "left_semi")
        .select(F.struct("*").alias("document"), *_dedup_key_columns())
        .groupBy("digest", "content")
        .agg(F.max_by("document", F.struct("document.doc_id")).alias("document"))
    )
    return _join_index_hits(documents, hits, "left_anti").union(
        deduplicated.select("document.*")
    )


def drop_indexed_documents(
    incoming: DataFrame, index: DigestIndex, corpus: DataFrame
) -> DataFrame:
    """Drop ``incoming`` rows whose text is in ``corpus``. ``index`` holds the corpus digests."""
    hits = _materialize_hits(index.probe(compute_digests(incoming)))
    existing = materialize(
        _join_index_hits(corpus, hits, "left_semi")
        .select(*_dedup_key_columns())
        .distinct()
    )
    join_conditions = [
        key_col == existing[name]
        for key_col, name in zip(_dedup_key_columns(incoming["text"]), existing.columns)
    ]
    false_positives = _join_index_hits(incoming, hits, "left_semi").join(
        existing, join_conditions, "left_anti"
    )
    return _join_index_hits(incoming, hits, "left_anti").union(false_positives)


def _materialize_hits(hits: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(hits))


def _join_index_hits(documents: DataFrame, hits: DataFrame, how: str) -> DataFrame:
    return documents.join(
        hits, index_key(text_digest(documents["text"])) == hits["key"], how
    )


def _dedup_key_columns(text: Column | str = "text") -> tuple[Column, Column]:
    content = F.coalesce(text, F.lit(""))
    return text_digest(content).alias("digest"), content.alias("content")
