"""Parsing of bronze text into typed silver values: one output row per input row, no validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.identity import (
    LONG_NAMES,
    nation_code,
    sail_number,
    extract_sailor_name,
    extract_team_name,
)
from wakeline.functions.keys import key_to_day, snapshot_key
from wakeline.functions.parsing import (
    parse_coordinate,
    parse_heading,
    parse_measure,
    report_time,
)
from wakeline.schemas import (
    HEADING_COLUMNS,
    LINEAGE_COLUMNS,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    PUBLISHED_COLUMN_NAMES,
    VALUE_COLUMNS,
)


def with_snapshot_key(rows: DataFrame, extension: str = "csv") -> DataFrame:
    """Add ``file_ts``, ``date_part`` and ``time_part`` from ``source_file``; null if unparseable."""
    return rows.withColumn(
        "file_ts", snapshot_key("source_file", extension)
    ).withColumns(
        {"date_part": key_to_day("file_ts"), "time_part": F.substring("file_ts", -6, 6)}
    )


def with_long_name(rows: DataFrame, long_names: DataFrame | None = None) -> DataFrame:
    """Add ``long_name``: the longest known ``sailor`` name that is a prefix of ``skipper_boat``.

    A match must end at a word boundary. The first word is the join key, so each row has only a
    few candidates. Spark broadcasts the lookup table if it is small enough, and shuffles otherwise.
    """
    if long_names is None:
        candidates = rows.withColumn("_names", F.lit(list(LONG_NAMES)))
    else:
        by_first_word = long_names.groupBy(
            F.substring_index("sailor", " ", 1).alias("_first")
        )
        candidates = rows.join(
            by_first_word.agg(F.collect_set("sailor").alias("_names")),
            F.substring_index("skipper_boat", " ", 1) == F.col("_first"),
            "left",
        )
    space = F.lit(" ")
    padded_cell = F.concat("skipper_boat", space)
    # All matches are prefixes of the same string, so the lexicographic maximum is the longest.
    longest_match = F.array_max(
        F.filter("_names", lambda name: padded_cell.startswith(F.concat(name, space)))
    )
    return candidates.withColumn("long_name", longest_match).drop("_first", "_names")


def _parse_column(column: str) -> Column:
    if column in POSITION_COLUMNS:
        return parse_coordinate(column)
    if column in HEADING_COLUMNS:
        return parse_heading(column)
    match column:
        case "rank_text":
            return F.col(column)
        case "sailor":
            return extract_sailor_name("skipper_boat", "long_name")
        case "team":
            return extract_team_name("skipper_boat", "long_name")
        case "nation_code":
            return nation_code("nationality_sail")
        case "sail":
            return sail_number("nationality_sail")
        case "report_time":
            return report_time("file_ts", "time_text")
    raise ValueError(f"{column} is not a silver value")


def with_typed(rows: DataFrame, *columns: str) -> DataFrame:
    """Add the given typed silver columns, replacing any bronze columns of the same name.

    ``sailor`` and ``team`` require :func:`with_long_name`; ``report_time`` requires ``file_ts``.
    """
    measures = [name for name in columns if name in MEASURE_COLUMNS]
    column_exprs = {
        name: _parse_column(name) for name in columns if name not in measures
    }
    if not measures:
        return rows.withColumns(column_exprs)
    # Parse all measures with one array transform. With an expression per column, the generated
    # method exceeds the JVM's JIT size limit and parsing is several times slower.
    column_exprs["_measures"] = F.transform(F.array(*measures), parse_measure)
    unpacked = {
        name: F.get("_measures", position) for position, name in enumerate(measures)
    }
    return rows.withColumns(column_exprs).withColumns(unpacked).drop("_measures")


def to_silver(bronze: DataFrame, long_names: DataFrame | None = None) -> DataFrame:
    """Return the lineage columns followed by all 22 silver value columns. Requires ``file_ts``."""
    lineage_columns = [column for column in LINEAGE_COLUMNS if column in bronze.columns]
    typed = with_typed(with_long_name(bronze, long_names), *VALUE_COLUMNS)
    return typed.select(*lineage_columns, *VALUE_COLUMNS)


def to_published_schema(silver: DataFrame) -> DataFrame:
    """Select the 22 value columns without lineage, and rename them for downstream consumers."""
    return silver.select(*VALUE_COLUMNS).withColumnsRenamed(PUBLISHED_COLUMN_NAMES)
