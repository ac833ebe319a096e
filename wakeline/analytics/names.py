"""Infer the boundary between the sailor name and the team name in ``skipper_boat``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.series import latest_per_key
from wakeline.operators.typed import with_long_name
from wakeline.runtime import materialize

# A word in a name may contain only letters, combining marks, apostrophes, periods and hyphens.
_NAME_WORD_PATTERN = r"\A[\p{L}\p{M}'’.-]+\z"


def discover_long_names(
    bronze: DataFrame, long_names: DataFrame, min_sailors: int = 3, min_rows: int = 3
) -> DataFrame:
    """Find names of more than two words missing from ``long_names``, with their ``evidence``.

    ``particle``: the words between the first and the last are particles such as *van*. A particle
    is a word that occurs in the middle of at least ``min_sailors`` known names and ends none.

    ``teams``: the same prefix precedes different teams in different races. Its last word must not
    be a particle, or a likely team word (one shared by at least ``min_sailors`` sailors).

    Each ``skipper_boat`` value counts only toward its longest candidate. A name needs ``min_rows``
    bronze rows. Names are deduplicated case-insensitively, keeping the most frequent spelling.
    """
    cells = materialize(
        bronze.groupBy("race_id", "skipper_boat")
        .agg(F.count("*").alias("row_count"))
        .withColumn("cell", F.monotonically_increasing_id())
    )
    prefixes = materialize(
        _explode_name_prefixes(cells, _find_name_particles(long_names, min_sailors))
    )

    length_by_particle = F.min(F.when(~F.col("is_particle"), F.col("words")))
    length_by_teams = F.max(F.when(F.col("before_teams"), F.col("words")))
    name_lengths = (
        prefixes.join(
            _find_prefixes_before_teams(prefixes, min_sailors), "head", "left"
        )
        .groupBy("cell")
        .agg(
            F.greatest(length_by_particle, length_by_teams).alias("words"),
            F.when(length_by_teams.isNull(), "particle")
            .otherwise("teams")
            .alias("evidence"),
        )
        .filter("words > 2")
    )
    candidates = (
        with_long_name(cells.join(name_lengths, "cell"), long_names)
        .withColumn("sailor", F.expr("substring_index(skipper_boat, ' ', words)"))
        .filter("length(sailor) >= length(coalesce(long_name, ''))")
        .groupBy("sailor", "words")
        .agg(
            F.count_distinct("race_id").alias("races"),
            F.sum("row_count").alias("row_count"),
            F.max("evidence").alias("evidence"),
        )
        .withColumn("folded", F.upper("sailor"))
    )
    return (
        latest_per_key(candidates, ["folded"], ["row_count", "sailor"])
        .filter(F.col("row_count") >= min_rows)
        .join(long_names, "sailor", "left_anti")
        .drop("folded")
    )


def _find_name_particles(long_names: DataFrame, min_sailors: int) -> DataFrame:
    words = long_names.distinct().select(F.split("sailor", " ").alias("words"))
    is_particle = (F.count("*") >= min_sailors) & F.expr("bool_and(at < length - 1)")
    return (
        words.selectExpr(
            "size(words) AS length", "posexplode(words) AS (at, last_word)"
        )
        .filter("at > 0")
        .groupBy("last_word")
        .agg(is_particle.alias("is_particle"))
        .filter("is_particle")
    )


def _explode_name_prefixes(cells: DataFrame, particles: DataFrame) -> DataFrame:
    """Explode each ``skipper_boat`` value into one row per word prefix that could be a name.

    Prefixes can be any length. Each is identified by ``head``, a hash of its words and their
    positions, which avoids copying a long value's text once per word.
    """
    cell_window = Window.partitionBy("cell").orderBy("at")
    words = cells.select(
        "cell",
        "race_id",
        F.xxhash64(F.upper(F.substring_index("skipper_boat", " ", 2))).alias(
            "first_two"
        ),
        F.posexplode(F.split("skipper_boat", " ")).alias("at", "last_word"),
    )
    prefix_columns = {
        "words": F.col("at") + 1,
        "head": F.bit_xor(F.xxhash64("at", "last_word")).over(cell_window),
        "is_name": F.bool_and(F.col("last_word").rlike(_NAME_WORD_PATTERN)).over(
            cell_window
        ),
        "next_word": F.lead("last_word").over(cell_window),
    }
    return (
        words.withColumns(prefix_columns)
        .filter("is_name AND words > 1")
        .drop("at", "is_name")
        .join(particles, "last_word", "left")
        .fillna({"is_particle": False})
    )


def _find_prefixes_before_teams(prefixes: DataFrame, min_sailors: int) -> DataFrame:
    team_words = (
        prefixes.groupBy("last_word")
        .agg(F.count_distinct("first_two").alias("sailors"))
        .filter(F.col("sailors") >= min_sailors)
    )
    team_varies = F.expr(
        "min(next_word) < max(next_word) AND min(race_id) < max(race_id)"
    )
    return (
        prefixes.filter("words > 2 AND NOT is_particle")
        .groupBy("head", "last_word")
        .agg(team_varies.alias("before_teams"))
        .filter("before_teams")
        .join(team_words, "last_word", "left_anti")
        .drop("last_word")
    )
