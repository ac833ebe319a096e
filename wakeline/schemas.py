"""Column names, keys and declared schemas of the bronze and silver layers."""

from pyspark.sql import DataFrame

# The 20 leaderboard columns, in sheet order.
BRONZE_COLUMNS = (
    "rank_text",
    "nationality_sail",
    "skipper_boat",
    "time_text",
    "latitude",
    "longitude",
    "heading_30min",
    "speed_30min",
    "avg_speed_30min",
    "distance_30min",
    "heading_last_report",
    "speed_last_report",
    "avg_speed_last_report",
    "distance_last_report",
    "heading_24h",
    "speed_24h",
    "avg_speed_24h",
    "distance_24h",
    "dtf",
    "dtl",
)

POSITION_COLUMNS = BRONZE_COLUMNS[4:6]
NUMERIC_COLUMNS = BRONZE_COLUMNS[6:]
HEADING_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name.startswith("heading"))
MEASURE_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name not in HEADING_COLUMNS)
SPEED_COLUMNS = tuple(name for name in MEASURE_COLUMNS if "speed" in name)
IDENTITY_COLUMNS = ("sailor", "team", "nation_code", "sail")

LINEAGE_COLUMNS = ("source_file", "row_no", "race_id", "file_ts")
VALUE_COLUMNS = (
    "rank_text",
    *POSITION_COLUMNS,
    *NUMERIC_COLUMNS,
    *IDENTITY_COLUMNS,
    "report_time",
)
SILVER_COLUMNS = (*LINEAGE_COLUMNS, *VALUE_COLUMNS)

# Column names used in bronze CSV headers and in the exported leaderboard.
PUBLISHED_COLUMN_NAMES = {
    "rank_text": "rank",
    "time_text": "time",
    "sailor": "Sailor",
    "team": "Team",
    "nation_code": "Nation",
    "sail": "Sail",
    "report_time": "Time in France",
}
BRONZE_HEADER = tuple(PUBLISHED_COLUMN_NAMES.get(name, name) for name in BRONZE_COLUMNS)

# Bronze CSV escapes quotes by doubling them, treats backslashes literally and keeps whitespace.
BRONZE_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Composite keys for a source file line, a boat and a race-wide leaderboard snapshot.
LINE_KEY = ["source_file", "row_no"]
BOAT_KEY = ["race_id", "sail"]
RACE_SNAPSHOT_KEY = ["race_id", "file_ts"]

SILVER_TYPES = {
    **dict.fromkeys(SILVER_COLUMNS, "string"),
    **dict.fromkeys((*POSITION_COLUMNS, *MEASURE_COLUMNS), "float"),
    **dict.fromkeys(("row_no", *HEADING_COLUMNS), "int"),
    "race_id": "bigint",
    "report_time": "timestamp_ntz",
}


def schema_ddl(df: DataFrame, *columns: str) -> str:
    """Return the DDL schema for the given columns of ``df``, or for all columns by default."""
    types = dict(df.dtypes)
    return ", ".join(f"`{name}` {types[name]}" for name in columns or types)


def silver_schema(*columns: str) -> str:
    """Return the DDL schema for the given silver columns."""
    return ", ".join(f"{name} {SILVER_TYPES[name]}" for name in columns)


SILVER_SCHEMA = silver_schema(*SILVER_COLUMNS)
BRONZE_SCHEMA = ", ".join(f"{name} string" for name in BRONZE_COLUMNS)
BRONZE_ROWS_SCHEMA = f"source_file string, row_no int, race_id bigint, modified_at timestamp_ntz, {BRONZE_SCHEMA}"
WATERMARK_SCHEMA = "race_id bigint, mark string, stored_at timestamp_ntz"
