"""Check algorithms that avoid pairwise joins against brute force on normal and oversized groups."""

import math
import random
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest

from tests.builders import make_df, make_silver_rows, write_dataset
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, to_tuples
from wakeline.analytics.ratings import compute_sailor_ratings
from wakeline.operators.components import connected_components
from wakeline.operators.groups import DEFAULT_GROUP_LIMIT
from wakeline.queries import estimates, standings, tracks
from wakeline.queries.catalog import get_reference_sql
from wakeline.queries.shared_sql import POSITION_FIXES, REPORTS
from wakeline.runtime import settings

START = datetime(2024, 11, 10)


@pytest.fixture(scope="module")
def large_field_dir(tmp_path_factory):
    """Write three snapshots of 400 boats with dense, chained, identical and isolated positions."""
    rng = random.Random(3)
    clusters = [(0, 180, 1.2), (89.8, 0, 0.3), (-40, 20, 0), (0, 0, 80)]
    clusters += [(10, 10, 0.02), (10.2, 10, 0.02)]

    def make_report(boat_no, step):
        latitude, longitude, spread = rng.choice(clusters)
        return {
            "sail": f"S {boat_no}",
            "at": START + timedelta(hours=4 * step),
            "latitude": min(90, latitude + rng.uniform(-spread, spread)),
            "longitude": (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
            "dtf": rng.choice((500, rng.randrange(60), rng.uniform(0, 999))),
        }

    reports = [
        make_report(n, step)
        for step in range(3)
        for n in range(400)
        if rng.random() < 0.95
    ]
    return write_dataset(
        tmp_path_factory.mktemp("field"), silver_reports=make_silver_rows(reports)
    )


@pytest.mark.parametrize("limit", [DEFAULT_GROUP_LIMIT, 40])
@pytest.mark.parametrize(
    "query", [standings.nearest_rival, standings.boat_packs, standings.overtakes]
)
def test_large_field_matches_reference_sql(
    spark, large_field_dir, group_limit, query, limit
):
    # Use a small Arrow batch size so that a task's groups span batch boundaries.
    with group_limit(limit), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}
    ):
        assert_matches_sql(
            query(spark, large_field_dir), get_reference_sql(query), large_field_dir
        )


@pytest.mark.parametrize("limit", [DEFAULT_GROUP_LIMIT, 10])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, group_limit, limit
):
    chain = random.Random(5).sample(range(60), 60)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(1, 150, leaf) for leaf in range(100, 150)] + [(1, 200, 200), (2, 7, 5)]
    expected = [(1, n, 0) for n in chain] + [(1, n, 100) for n in range(100, 151)]
    with group_limit(limit):
        result_df = connected_components(
            spark.createDataFrame(edges, "g int, a int, b int"), ["g"]
        )
    assert_rows_equal(result_df, [*expected, (1, 200, 200), (2, 5, 5), (2, 7, 5)])


def douglas_peucker(points, first, last):
    """Return the indices of the points to retain between ``first`` and ``last``, exclusive."""
    (ax, ay), (bx, by) = points[first], points[last]

    def distance_to_segment(index):
        px = points[index][0] - ax
        py = points[index][1] - ay
        dx = bx - ax
        dy = by - ay
        projection = (
            min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        )
        return math.hypot(px - projection * dx, py - projection * dy)

    split = max(range(first + 1, last), key=distance_to_segment, default=None)
    if split is None or distance_to_segment(split) <= 0.1:
        return []
    return [
        *douglas_peucker(points, first, split),
        split,
        *douglas_peucker(points, split, last),
    ]


def simplify_without_spark(data_dir):
    sql = f"SELECT race_id, sail, report_time, latitude, longitude FROM {POSITION_FIXES} ORDER BY ALL"
    for _, boat_fixes in groupby(
        to_tuples(run_sql(sql, data_dir)), key=lambda fix: fix[:2]
    ):
        track = list(boat_fixes)
        points, wrap_count = [], 0
        for prev_fix, fix in zip([track[0], *track], track):
            lon_delta = fix[4] - prev_fix[4]
            wrap_count += (lon_delta < -180) - (lon_delta > 180)
            points.append((fix[4] + 360 * wrap_count, fix[3]))
        indices = sorted(
            {0, len(track) - 1, *douglas_peucker(points, 0, len(track) - 1)}
        )
        yield from (
            (*track[i][:3], point_no, *track[i][3:])
            for point_no, i in enumerate(indices, 1)
        )


@pytest.mark.parametrize(
    ("dataset", "limit"),
    [
        ("season_dir", DEFAULT_GROUP_LIMIT),
        ("awkward_dir", DEFAULT_GROUP_LIMIT),
        ("sample_dir", 25),
    ],
)
def test_simplify_tracks_matches_python_reference(
    spark, request, group_limit, dataset, limit
):
    data_dir = request.getfixturevalue(dataset)
    with group_limit(limit):
        assert_rows_equal(
            tracks.simplify_tracks(spark, data_dir),
            list(simplify_without_spark(data_dir)),
        )


def test_long_straight_track_across_antimeridian_keeps_only_endpoints(
    spark, tmp_path, group_limit
):
    longitudes = (177, 178, 179, -180, -179, -178)
    reports = make_silver_rows(
        {
            "sail": "A",
            "at": START + timedelta(hours=n),
            "latitude": 5,
            "longitude": longitude,
        }
        for n, longitude in enumerate(longitudes)
    )
    with group_limit(3):
        result_df = tracks.simplify_tracks(
            spark, write_dataset(tmp_path, silver_reports=reports)
        )
    assert_rows_equal(
        result_df.select("point_no", "longitude"), [(1, 177.0), (2, -178.0)]
    )


def compute_least_squares_ratings(entries):
    races, sailors = (sorted({entry[i] for entry in entries}) for i in (0, 1))
    design = [
        [term in (race, sailor) for term in races + sailors]
        for race, sailor, _ in entries
    ]
    penalty = np.eye(len(sailors), len(races) + len(sailors), len(races))
    targets = [math.log(speed) for *_, speed in entries] + [0] * len(sailors)
    log_ratings = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0][
        len(races) :
    ]
    race_counts = [sum(entry[1] == sailor for entry in entries) for sailor in sailors]
    return list(zip(sailors, race_counts, np.exp(log_ratings).tolist()))


def test_season_ratings_match_least_squares_solution(spark, season_dir):
    sql = f"""SELECT race_id, sailor, avg(avg_speed_24h) FROM {REPORTS}
        WHERE sailor <> '' AND avg_speed_24h > 0 AND avg_speed_24h <= 45 GROUP BY ALL"""
    expected = compute_least_squares_ratings(to_tuples(run_sql(sql, season_dir)))
    assert_rows_equal(estimates.sailor_ratings(spark, season_dir), expected)


def test_ratings_exclude_invalid_and_duplicate_reports(spark):
    entries = [(1, "Al", 12), (1, "Bo", 9), (2, "Bo", 20), (2, "Cy", 15), (2, "Al", 21)]
    entries += [(3, "Di", 5)]
    invalid = [
        (1, "", 9),
        (1, "Ed", 0),
        (2, "Flo", 46),
        (3, "Gus", math.nan),
        (3, "Hal", None),
    ]
    reports = make_silver_rows(
        {
            "race_id": race,
            "sail": f"S{name}",
            "sailor": name,
            "avg_speed_24h": speed,
            "at": START,
        }
        for race, name, speed in entries + invalid
    )
    ratings_df = compute_sailor_ratings(make_df(spark, "silver_reports", reports * 2))
    assert_rows_equal(ratings_df, compute_least_squares_ratings(entries))
