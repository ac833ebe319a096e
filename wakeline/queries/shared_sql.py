"""DuckDB SQL fragments shared by multiple queries."""

from wakeline.schemas import (
    BRONZE_COLUMNS,
    NUMERIC_COLUMNS,
    HEADING_COLUMNS,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    VALUE_COLUMNS,
)

BRONZE_LIST = ", ".join(BRONZE_COLUMNS)
VALUE_LIST = ", ".join(VALUE_COLUMNS)

VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def strip_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def snapshot_key_sql(file_col: str, extension: str = "csv") -> str:
    return rf"nullif(regexp_extract({file_col}, 'leaderboard_(\d{{8}}_\d{{6}})\.{extension}', 1), '')"


def snapshot_time_sql(key: str) -> str:
    return rf"try_strptime(regexp_extract({key}, '^\d{{8}}_\d{{6}}$'), '%Y%m%d_%H%M%S')"


def hours_between_sql(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def distance_nm_sql(a: str, b: str) -> str:
    """Build SQL for the great-circle distance in nautical miles between two rows or structs."""
    return f"""(2 * 3440.065 * asin(least(1, sqrt(
        sin(radians({b}.latitude::DOUBLE - {a}.latitude) / 2) ^ 2
        + cos(radians({a}.latitude::DOUBLE)) * cos(radians({b}.latitude::DOUBLE))
          * sin(radians({b}.longitude::DOUBLE - {a}.longitude) / 2) ^ 2))))"""


def sail_number_sql(column: str) -> str:
    return f"coalesce(array_to_string(string_split({column}, ' ')[2:3], ' '), '')"


def _parse_coordinate_sql(expr: str) -> str:
    degrees = f"string_split({expr}, '°')[1]"
    rest = f"string_split({expr}, '°')[2]"
    return rf"""coalesce(
        CASE WHEN regexp_full_match({degrees}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN
            (try_cast({degrees} AS FLOAT)
             + try_cast(regexp_extract({rest}, '^[0-9.]+') AS FLOAT) / 60::FLOAT)
            * if(right({rest}, 1) IN ('S', 'W'), -1, 1)::FLOAT
        END, 'NaN'::FLOAT)"""


def _parse_numeric_sql(column: str) -> str:
    if column not in HEADING_COLUMNS:
        return f"try_cast(regexp_replace({column}, '[^0-9.]', '', 'g') AS FLOAT)"
    decimal = (
        rf"regexp_extract(replace({column}, '°', ''), '^ *[+-]?(\d+\.?\d*|\.\d+) *$')"
    )
    return f"try_cast(trunc(try_cast({decimal} AS DOUBLE)) AS INTEGER)"


def parse_bronze_sql(relation: str, extension: str = "csv") -> str:
    """Build a subquery that parses a bronze relation into silver columns and adds ``file_ts``."""
    numeric_exprs = ", ".join(
        [f"{_parse_coordinate_sql(name)} AS {name}" for name in POSITION_COLUMNS]
        + [f"{_parse_numeric_sql(name)} AS {name}" for name in NUMERIC_COLUMNS]
    )
    return rf"""(
    SELECT * EXCLUDE (nationality_sail, skipper_boat, time_text, listed) REPLACE ({numeric_exprs}),
        coalesce(listed, array_to_string(string_split(skipper_boat, ' ')[1:2], ' '), '') AS sailor,
        CASE WHEN listed IS NOT NULL THEN trim(substr(skipper_boat, length(listed) + 2, 1000), ' ')
             ELSE coalesce(array_to_string(string_split(skipper_boat, ' ')[3:1002], ' '), '')
        END AS team,
        string_split(nationality_sail, ' ')[1] AS nation_code,
        {sail_number_sql("nationality_sail")} AS sail,
        CASE WHEN regexp_matches(time_text, '^([01]\d|2[0-3]):[0-5]\d')
             THEN try_strptime(left(file_ts, 8) || ' ' || left(time_text, 5), '%Y%m%d %H:%M')
        END AS report_time
    FROM (
        SELECT *, {snapshot_key_sql("source_file", extension)} AS file_ts,
            (SELECT arg_max(sailor, length(sailor)) FROM long_names
             WHERE starts_with(skipper_boat || ' ', sailor || ' ')) AS listed
        FROM {relation}))"""


TYPED_ROWS = parse_bronze_sql("bronze_rows")

# Correlated subquery for a race's watermark. The outer relation must be aliased as "b".
WATERMARK = rf"""coalesce((
    SELECT max({strip_sql("mark")}) FROM waterlines w
    WHERE w.race_id = b.race_id AND regexp_full_match({strip_sql("mark")}, '\d{{8}}_\d{{6}}')
), '00000000_000000')"""

_FINITE = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}"
    for name in POSITION_COLUMNS + MEASURE_COLUMNS
)

DISTINCT_LINES = f"(SELECT DISTINCT * REPLACE ({_FINITE}) FROM silver_reports)"

REPORTS = f"""(
    SELECT * REPLACE ({_FINITE}) FROM silver_reports WHERE sail <> ''
    QUALIFY row_number() OVER (
        PARTITION BY race_id, sail, file_ts ORDER BY source_file DESC, row_no DESC) = 1)"""

POSITION_FIXES = f"""(
    SELECT * FROM silver_reports WHERE sail <> '' AND report_time IS NOT NULL AND {VALID_COORDINATES}
    QUALIFY row_number() OVER (
        PARTITION BY race_id, sail, report_time ORDER BY source_file DESC, row_no DESC) = 1)"""
