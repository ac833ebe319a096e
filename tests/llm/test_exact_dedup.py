"""Test the cuckoo filter, the digest index, and the exact deduplication built on them."""

import hashlib

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import LONG_TEXT, documents, table
from wakeline.llm import exact_dedup, queries
from wakeline.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter
from wakeline.llm.digest_index import DigestIndex
from wakeline.llm.exact_dedup import (
    compute_digests,
    drop_exact_duplicates,
    drop_indexed_documents,
    find_exact_duplicates,
)
from wakeline.runtime import BROADCAST_ROWS_SETTING, settings


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(1 << 60, size=count)


def test_filter_has_no_false_negatives_and_supports_deletion():
    keys = random_keys(30_000, 1)
    cuckoo_filter = CuckooFilter(CuckooFilter.holding(keys).to_bytes())
    assert len(keys) / (cuckoo_filter.buckets * SLOTS_PER_BUCKET) > 0.9
    assert (
        cuckoo_filter.contains(keys).all()
        and cuckoo_filter.contains(random_keys(100_000, 2)).mean() < 0.0005
    )
    cuckoo_filter.delete(keys[::2])
    assert (
        cuckoo_filter.contains(keys[1::2]).all()
        and cuckoo_filter.contains(keys[::2]).mean() < 0.001
    )


def test_full_filter_reports_overflow():
    assert not CuckooFilter.holding(random_keys(0, 1), buckets=4).insert(
        random_keys(17, 1)
    )


def test_index_tracks_remaining_duplicates_across_resharding_and_reload(
    spark, tmp_path
):
    def make_digests(start, end):
        return compute_digests(
            spark.range(start, end).selectExpr("id AS doc_id", "string(id) AS text")
        )

    index, hits_df = DigestIndex.empty(spark, n_shards=1, keys_per_shard=1500).insert(
        make_digests(0, 1000)
    )
    assert hits_df.count() == 0
    index, hits_df = index.insert(make_digests(900, 4000))
    assert index.n_shards == 4 and 100 <= hits_df.count() <= 103

    index.delete(make_digests(-50, 1000)).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert index.probe(make_digests(900, 4000)).count() == 3100
    assert index.probe(make_digests(-50, 900)).count() <= 2


def test_delete_preserves_key_with_colliding_fingerprint(spark):
    # These synthetic digests differ only in bits that a small filter ignores.
    first_df, second_df = (
        table(spark, [(f"1234567{digit}0000000",)], "digest string") for digit in "12"
    )
    index, _ = DigestIndex.empty(spark, n_shards=1).insert(first_df)
    index, false_positives_df = index.insert(second_df)
    assert false_positives_df.count() == 1
    assert index.delete(first_df).probe(second_df).count() == 1


def test_query_matches_reference_sql(spark, season_dir):
    with duckdb.connect() as conn:
        conn.register("documents", queries.read_corpus(spark, season_dir).toArrow())
        expected = conn.sql(queries.EXACT_DUPLICATE_DOCUMENTS_SQL).fetchall()
    with settings(
        spark, {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_rows_equal(
            queries.exact_duplicate_documents(spark, season_dir), expected
        )


def test_handles_edge_case_rows(spark):
    cases = [
        *[(1, None, 2, 2, False), (2, "", 2, 2, True), (3, " ", 3, 1, True)],
        *[
            (4, LONG_TEXT, 5, 2, False),
            (5, LONG_TEXT, 5, 2, True),
            (6, f"{LONG_TEXT}.", 6, 1, True),
        ],
        *[(7, "é", 7, 3, True), (7, "é", 7, 3, False), (None, "é", 7, 3, False)],
        (None, "É", None, 1, True),
    ]
    corpus_df = documents(spark, [case[:2] for case in cases])
    assert_rows_equal(
        find_exact_duplicates(corpus_df),
        [
            (doc_id, *rest, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text, *rest in cases
        ],
    )
    deduplicated_df = drop_exact_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [case[:2] for case in cases if case[-1]],
    )


def test_resolves_digest_collisions_by_comparing_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "text_digest", lambda text: F.sha2(F.left(text, F.lit(1)), 256)
    )
    corpus_df = documents(spark, [(1, "ab"), (2, "ac"), (3, "ab")])
    assert_rows_equal(
        find_exact_duplicates(corpus_df).select("doc_id", "keep_id"),
        [(1, 3), (2, 2), (3, 3)],
    )

    index, _ = DigestIndex.empty(spark).insert(compute_digests(corpus_df))
    incoming_df = documents(spark, [(4, "ac"), (5, "ad"), (6, "new")])
    assert sorted(
        to_tuples(
            drop_indexed_documents(incoming_df, index, corpus_df).select("doc_id")
        )
    ) == [(5,), (6,)]
