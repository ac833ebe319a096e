"""Check that each query with reference SQL matches its rows, columns and types."""

import pytest

from tests.builders import write_dataset
from tests.compare import assert_matches_sql
from wakeline.queries.catalog import all_queries, get_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if get_reference_sql(query)
)

# Queries with a separate code path for skewed groups, each with a limit that some groups exceed.
SPLIT_THRESHOLDS = {
    "racing_table": 12,
    "audit_published_figures": 20,
    "boat_name_history": 25,
    "boat_summary": 25,
    "rolling_speed": 25,
    "stall_episodes": 25,
    "frozen_reports": 25,
    "position_spikes": 25,
    "line_crossings": 25,
    "silver_to_gold": 25,
    "track_legs": 25,
    "resample_tracks": 25,
    "race_standings": 25,
    "overtakes": 4,
    "nearest_rival": 4,
    "resolve_boat_identities": 12,
    "time_behind_leader": 250,
    "stream_live_leaderboard": 4,
    "stream_reporting_sessions": 10,
}


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(("name", "limit"), SPLIT_THRESHOLDS.items())
def test_matches_sql_on_skewed_groups(spark, awkward_dir, group_limit, name, limit):
    with group_limit(limit):
        assert_query_matches_sql(spark, name, awkward_dir)


def test_empty_tables_return_empty_results(spark, tmp_path):
    empty_data_dir = write_dataset(tmp_path)
    assert [
        name
        for name, query in QUERIES.items()
        if query(spark, empty_data_dir).collect()
    ] == []
