"""Test the pipeline end to end and every query on empty tables. Injected documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import to_tuples
from tests.llm.corpus import LONG_TEXT, replace_words, table, with_clashing_columns
from wakeline.llm import queries
from wakeline.llm.chat import format_reply_trees, turns_to_reply_trees
from wakeline.runtime import empty_dataframe, materialize
from wakeline.sources.tables import table_path


def test_each_stage_handles_injected_and_edge_case_rows(spark, sample_dir):
    corpus_df = queries.read_corpus(spark, sample_dir)
    quality_labels = dict(to_tuples(queries.read_labels(spark, sample_dir, "quality")))
    good_texts = (
        text
        for n, text in to_tuples(corpus_df.select("doc_id", "text"))
        if quality_labels.get(n)
    )
    original = " ".join(reversed(max(good_texts, key=len).split()))
    injected_docs = [
        (9001, original),
        *[(9002, original)] * 2,
        (9003, replace_words(original, 7)),
    ]
    injected_docs += [
        (9004, "buy " * 300),
        (9005, None),
        (9006, ""),
        (9007, LONG_TEXT),
        (None, original[:900]),
    ]
    injected_rows = [(doc_id, text, None, None, None) for doc_id, text in injected_docs]
    docs_df = with_clashing_columns(
        corpus_df.union(
            table(spark, injected_rows, queries.CORPUS_SCHEMAS["documents"])
        )
    )

    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        doc_starts_df = docs_df.filter("start = 0") if name == "pack" else docs_df
        id_counts[name] = Counter(
            row.doc_id for row in doc_starts_df.select("doc_id").collect()
        )

    assert all(
        (n in id_counts["quality"]) == bool(label)
        for n, label in quality_labels.items()
    )
    tracked_ids = (9001, 9002, 9003, 9004, None)
    assert [id_counts["quality"][n] for n in tracked_ids] == [1, 2, 1, 0, 1]
    assert [id_counts["exact_dedup"][n] for n in tracked_ids] == [0, 1, 1, 0, 1]
    assert [id_counts["near_dedup"][n] for n in tracked_ids] == [0, 1, 0, 0, 1]
    assert id_counts["mix"].keys() < id_counts["near_dedup"].keys() and set(
        id_counts["mix"].values()
    ) == {1, 2}
    assert id_counts["pack"] == id_counts["mix"]


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty corpus"))
    for name, schema in queries.CORPUS_SCHEMAS.items():
        empty_dataframe(spark, schema).write.parquet(table_path(data_dir, name))
    return data_dir


def formatted_conversations(spark, data_dir):
    return format_reply_trees(
        turns_to_reply_trees(queries.read_corpus(spark, data_dir, "conversations"))
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        formatted_conversations,
        queries.document_languages,
        queries.document_likelihoods,
        queries.document_quality,
        queries.document_toxicity,
        queries.exact_duplicate_documents,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.packed_sequences,
        queries.source_mix,
    ],
)
def test_empty_tables_produce_empty_results(spark, nothing, query):
    assert query(spark, nothing).collect() == []
