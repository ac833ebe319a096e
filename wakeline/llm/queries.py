"""Predefined corpus queries over a dataset directory, configured with production settings.

The classifiers and the language model hold out one fold of the documents from training and flag
it in the output, so that they can be evaluated on unseen text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.embedding_dedup import find_embedding_duplicates
from wakeline.llm.exact_dedup import find_exact_duplicates
from wakeline.llm.language_id import fit_language_tagger
from wakeline.llm.lm_scoring import fit_language_model
from wakeline.llm.mixing import SourceMix, assign_cyclic_weights, mix_sources
from wakeline.llm.near_dedup import find_near_duplicates
from wakeline.llm.nn_descent import NnDescentConfig
from wakeline.llm.packing import pack_documents
from wakeline.llm.quality import fit_quality
from wakeline.llm.toxicity import fit_toxicity
from wakeline.runtime import spread
from wakeline.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from the dataset with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased as ``label``, from the labels table."""
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def standard_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def standard_mix(documents: DataFrame) -> SourceMix:
    """Sample 150% of the word count in at most two epochs, with source weights cycling 3, 1, 2."""
    weights = assign_cyclic_weights(documents, (3, 1, 2))
    return mix_sources(documents, weights, budget_share=1.5, max_epochs=2)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def _predict_labels(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = spread(documents).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(spread(read_corpus(spark, data_dir)), similarity=0.85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of power-of-two lengths up to 1,024, with token checksums."""
    sequences = pack_documents(
        spread(read_corpus(spark, data_dir)), standard_tokenizer()
    )
    return sequences.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", F.lit(0).cast("long").alias("offset"), "batch_id"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return standard_mix(read_corpus(spark, data_dir)).summary()


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's links with cosine similarity at least 0.9, and its connected component."""
    return find_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), NnDescentConfig(0.9)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, training on three quarters of the documents."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    labels = documents.filter(~held_out).selectExpr("doc_id", "lang AS label")
    prediction = fit_language_tagger(documents, labels).identify("text")
    tagged = spread(documents).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return tagged.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_quality(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _predict_labels(documents, held_out, model.score("text"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on six sevenths of the documents."""
    documents = spread(read_corpus(spark, data_dir))
    held_out = _in_fold(2, 7)
    model = fit_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.total).cast("long")
    return model.score(documents).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(train_tokens.alias("train_tokens"), "base_score", "score"),
    )


# Model-independent columns only. DuckDB has no CRC-32, so a "folds" table flags held-out rows.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on four fifths of the labels."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _predict_labels(documents, held_out, model.score("text"))
