"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the document columns. ``sf_dir`` is the dataset directory,
which also contains the quality labels.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.exact_dedup import drop_exact_duplicates
from wakeline.llm.near_dedup import drop_near_duplicates
from wakeline.llm.packing import pack_documents
from wakeline.llm.quality import fit_quality
from wakeline.llm.queries import (
    read_corpus,
    read_labels,
    standard_mix,
    standard_tokenizer,
)
from wakeline.runtime import release, scratch_scope, spread


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents scoring below 0.5.

    Each row is scored on its text only, with null text treated as empty. If no row is labelled,
    all rows are kept.
    """
    model = fit_quality(docs, read_labels(spark, sf_dir, "quality"))
    return spread(docs).filter(model.score("text") >= 0.5)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Rows with no words or a null id are kept, and a duplicate id is kept once.
    """
    return drop_near_duplicates(spread(docs), similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard data mix in order. A document appears at most twice, with the same id.

    A null source counts as a separate source, and each input row counts as one document.
    """
    return standard_mix(docs).rows()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into power-of-two-length sequences. Missing text yields only EOS."""
    return pack_documents(docs, standard_tokenizer())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents and return the training sequences.

    Each stage's output is written as Parquet to the shared checkpoint directory and released
    once the next stage's output has been written.
    """
    docs = read_corpus(spark, sf_dir)
    previous_checkpoints = []
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
        release(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs
