"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "count",
        "digest",
        "content",
        "label",
        "size",
        "weight",
        "target",
        "kept",
    ),
    *(
        "node",
        "component",
        "family",
        "position",
        "document",
        "fingerprint",
        "vector",
        "place",
    ),
)


def words(word_count: int, seed: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(word_count)
    ]


def make_text(word_count: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(word_count, seed, alphabet))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions in ``text`` with placeholders."""
    return " ".join(
        f"x{mark}x{idx}" if idx in positions else word
        for idx, word in enumerate(text.split())
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return with_clashing_columns(
        table(spark, padded_rows, "doc_id long, text string, source string")
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return table(spark, rows, f"doc_id long, label {label_type}")


LONG_TEXT = make_text(60_000, seed=99)
