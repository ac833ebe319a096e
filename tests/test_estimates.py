"""Check error bounds of approximate aggregations and evaluate models on held-out data."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import boat, bronze_rows, make_df, make_silver_rows
from tests.compare import assert_rows_equal, run_sql, to_tuples
from wakeline.analytics import finishes, forecasts, names, regimes
from wakeline.operators.sheets import finishers
from wakeline.queries import estimates
from wakeline.queries.shared_sql import DISTINCT_LINES, REPORTS, snapshot_time_sql
from wakeline.runtime import empty_dataframe, materialize
from wakeline.schemas import BOAT_KEY
from wakeline.sources.tables import read_table

START = datetime(2024, 11, 10)


@pytest.fixture(params=["season_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_constant_speed_report(sail, hour, dtf, knots=10):
    speeds = dict.fromkeys(
        ("avg_speed_30min", "avg_speed_last_report", "avg_speed_24h"), knots
    )
    return {"sail": sail, "at": START + timedelta(hours=hour), "dtf": dtf, **speeds}


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""SELECT race_id, list(speed_30min::DOUBLE) FROM {DISTINCT_LINES}
        WHERE speed_30min IS NOT NULL GROUP BY ROLLUP (race_id)"""
    speeds = {
        race: np.array(values) for race, values in to_tuples(run_sql(sql, data_dir))
    }
    rows = estimates.approx_speed_quantiles(spark, data_dir).collect()
    assert len(rows) == len(speeds)
    for row in rows:
        values, n = speeds[row.race_id], row.samples
        assert (n, row.grain) == (
            len(values),
            "total" if row.race_id is None else "race",
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values < estimate).sum() <= (quantile + 0.005) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * n - 1


def test_approx_boat_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT span, count(*), count(DISTINCT (race_id, sail))
        FROM (SELECT *, unnest([strftime(report_time, '%Y-%m-%d'), strftime(report_time, '%Y-%m'),
                                'all']) AS span FROM silver_reports)
        WHERE sail <> '' AND report_time IS NOT NULL GROUP BY span"""
    exact = sorted(to_tuples(run_sql(sql, data_dir)))
    estimated = sorted(to_tuples(estimates.approx_active_boats(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(a[2] - b[2]) <= max(2, 0.05 * b[2]) for a, b in zip(estimated, exact)
    )


def test_regime_clustering_converges_and_beats_quartile_baseline(spark, season_dir):
    speed_cols = ["speed_30min", "speed_last_report", "speed_24h"]
    speed_filter = " AND ".join(f"{name} BETWEEN 0 AND 45" for name in speed_cols)
    reports = run_sql(
        f"SELECT * FROM {REPORTS} WHERE {speed_filter}", season_dir
    ).to_pandas()
    labels = estimates.sailing_regimes(spark, season_dir).toArrow().to_pandas()
    labelled = reports.merge(labels, validate="one_to_one")
    assert len(labelled) == len(reports) == len(labels)

    points = labelled[speed_cols].to_numpy(float)
    regime = labelled["regime"].to_numpy()
    centroids = np.array(
        [points[regime == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == regime).mean() >= 0.99
    quartiles = np.array_split(points[np.argsort(points.sum(axis=1))], 4)
    quartile_error = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in quartiles
    )
    assert ((points - centroids[regime]) ** 2).sum() <= quartile_error


def test_regime_clustering_handles_fewer_points_than_clusters(spark):
    reports = make_silver_rows(
        {
            "sail": sail,
            "at": START,
            "speed_30min": 3,
            "speed_last_report": 3,
            "speed_24h": knots,
        }
        for sail, knots in (
            ("A", 30),
            ("B", 2),
            ("C", 2),
            ("D", 46),
            ("E", math.nan),
            ("", 2),
        )
    )
    labelled_df = regimes.cluster_sailing_regimes(
        make_df(spark, "silver_reports", reports)
    )
    assert_rows_equal(
        labelled_df.select("sail", "regime"), [("A", 1), ("B", 0), ("C", 0)]
    )


def test_regime_clustering_has_no_empty_clusters_on_skewed_data(spark):
    speeds_24h = [0] * 900 + [n / 4 for n in range(100)]
    reports = make_silver_rows(
        {
            "sail": f"S{n}",
            "at": START,
            "speed_30min": 0,
            "speed_last_report": 0,
            "speed_24h": knots,
        }
        for n, knots in enumerate(speeds_24h)
    )
    labelled_df = regimes.cluster_sailing_regimes(
        make_df(spark, "silver_reports", reports)
    )
    assert_rows_equal(labelled_df.select("regime").distinct(), [(0,), (1,), (2,), (3,)])


def test_forecast_covers_second_half_of_each_race_and_beats_persistence_baseline(
    spark, data_dir
):
    sql = f"""
        WITH timed AS (SELECT *, epoch({snapshot_time_sql("file_ts")}) AS t FROM {REPORTS})
        SELECT race_id, sail, a.file_ts, a.dtf::DOUBLE - b.dtf AS gain, a.avg_speed_24h * 24
        FROM timed a JOIN timed b USING (race_id, sail)
        WHERE b.t = a.t + 86400 AND gain BETWEEN 0 AND 1080 AND a.avg_speed_30min BETWEEN 0 AND 45
            AND a.avg_speed_last_report BETWEEN 0 AND 45 AND a.avg_speed_24h BETWEEN 0 AND 45
            AND a.t > (SELECT (min(t) + max(t)) / 2 FROM timed r WHERE r.race_id = a.race_id)"""
    samples = to_tuples(run_sql(sql, data_dir))
    forecast = estimates.forecast_daily_progress(spark, data_dir).toArrow()
    assert_rows_equal(
        forecast.drop_columns("predicted_nm"), [sample[:4] for sample in samples]
    )

    predicted = np.asarray(forecast["predicted_nm"])
    actual = np.asarray(forecast["actual_nm"])
    assert ((predicted >= 0) & (predicted <= 1080)).all()
    if len(samples) >= 1000:
        baseline_error = np.mean(
            [abs(gain - baseline) for *_, gain, baseline in samples]
        )
        assert np.abs(predicted - actual).mean() <= 0.8 * baseline_error


def test_forecast_falls_back_to_24h_speed_without_training_data(spark):
    reports = make_silver_rows(
        [
            make_constant_speed_report("A", 0, 900),
            make_constant_speed_report("A", 100, 500),
            make_constant_speed_report("A", 124, 300),
        ]
    )
    forecast_df = forecasts.forecast_daily_progress(
        make_df(spark, "silver_reports", reports)
    )
    assert_rows_equal(forecast_df.select("actual_nm", "predicted_nm"), [(200.0, 240.0)])


def test_forecast_trains_on_a_single_sample(spark):
    dtf_by_hour = {0: 900, 24: 750, 100: 500, 124: 300}
    reports = make_silver_rows(
        make_constant_speed_report("A", hour, dtf) for hour, dtf in dtf_by_hour.items()
    )
    forecast_df = forecasts.forecast_daily_progress(
        make_df(spark, "silver_reports", reports)
    )
    assert_rows_equal(forecast_df.select("actual_nm", "predicted_nm"), [(200.0, 150.0)])


def test_finish_time_accuracy_on_held_out_races(spark, archive_dir):
    arrivals_df = materialize(finishers(read_table(spark, archive_dir, "sheet_rows")))
    folds = [arrivals_df.where(f"race_id % 2 = {fold}") for fold in (0, 1)]
    silver_df, rows = read_table(spark, archive_dir, "silver_reports"), []
    for train_df, test_df in (folds, folds[::-1]):
        estimates_df = finishes.estimate_finish_times(silver_df, train_df, train_df)
        rows += (
            estimates_df.join(test_df, BOAT_KEY).where("arrived_at > as_of").collect()
        )

    assert len(rows) > 100
    errors = [
        abs(r.expected_finish - r.arrived_at) / (r.arrived_at - r.as_of) for r in rows
    ]
    assert np.median(errors) < 0.15
    in_range = [r.earliest_finish <= r.arrived_at <= r.latest_finish for r in rows]
    assert 0.65 < np.mean(in_range) < 0.95


def test_finish_time_accuracy_after_training_cutoff(spark, archive_dir):
    arrivals_by_boat = read_table(spark, archive_dir, "official_arrivals").groupBy(
        BOAT_KEY
    )
    arrivals_df = materialize(
        arrivals_by_boat.agg(F.min("arrived_at").alias("arrived_at"))
    )
    silver_df, rows = read_table(spark, archive_dir, "silver_reports"), []
    for cutoff in ("2025-01-10", "2025-02-10", "2025-03-10"):
        train_df = arrivals_df.where(f"arrived_at < TIMESTAMP_NTZ '{cutoff}'")
        history_df = silver_df.where(F.col("file_ts") < cutoff.replace("-", ""))
        estimates_df = finishes.estimate_finish_times(history_df, train_df, train_df)
        rows += (
            estimates_df.join(arrivals_df, BOAT_KEY)
            .where("arrived_at > as_of")
            .collect()
        )

    assert len(rows) > 100 and {row.method for row in rows} == {"learnt"}
    errors = [
        abs(r.expected_finish - r.arrived_at) / (r.arrived_at - r.as_of) for r in rows
    ]
    assert np.median(errors) < 0.15
    assert (
        0.65
        < np.mean([r.earliest_finish <= r.arrived_at <= r.latest_finish for r in rows])
        < 0.95
    )


def make_empty_finishers_df(spark):
    return empty_dataframe(
        spark, "race_id bigint, sail string, arrived_at timestamp_ntz"
    )


def test_single_distance_outlier_does_not_drop_boat_or_mark_it_finished(spark):
    outliers = {
        "low": (20, 50),
        "less low": (20, 500),
        "first": (0, 50),
        "late": (44, 50),
        "last": (52, 50),
    }
    reports = [
        make_constant_speed_report(
            sail, hour, outlier_dtf if hour == outlier_hour else 5000 - 10 * hour
        )
        for sail, (outlier_hour, outlier_dtf) in outliers.items()
        for hour in range(0, max(48, outlier_hour) + 1, 4)
    ]
    silver_df = make_df(spark, "silver_reports", make_silver_rows(reports))
    estimates_df = finishes.estimate_finish_times(
        silver_df, make_empty_finishers_df(spark), make_empty_finishers_df(spark)
    )
    assert_rows_equal(
        estimates_df.select("sail", "hours_to_go", "method"),
        [(s, 452.0, "pace") for s in outliers],
    )


def test_finish_model_trains_on_three_finishers_without_lookahead(spark):
    # These boats report 10 knots, but their distance to finish decreases at only 5 knots.
    reports = [
        make_constant_speed_report(sail, hour, 510 - 5 * hour)
        for sail in "ABC"
        for hour in range(0, 101, 4)
    ]
    reports += [
        make_constant_speed_report("later", 200, 300),
        {**make_constant_speed_report("earlier", 50, 300), "race_id": 2},
    ]
    silver_df = make_df(spark, "silver_reports", make_silver_rows(reports))
    arrival = {"race_id": 1, "arrived_at": START + timedelta(hours=102)}
    arrivals_df = make_df(
        spark, "official_arrivals", [{**arrival, "sail": sail} for sail in "ABC"]
    )
    estimates_df = finishes.estimate_finish_times(
        silver_df, arrivals_df, make_empty_finishers_df(spark)
    )
    assert_rows_equal(
        estimates_df.select("sail", "hours_to_go", "finished_boats", "method"),
        [("earlier", 30.0, 0, "pace"), ("later", 30 * math.sqrt(2), 3, "learnt")],
    )


def test_only_boats_still_racing_get_a_finish_time(spark):
    reports = [
        make_constant_speed_report(sail, 48, 100)
        for sail in ("racing", "finished", "retired")
    ]
    reports += [
        make_constant_speed_report("silent", 0, 600),
        make_constant_speed_report("typo", 44, 200),
        make_constant_speed_report("typo", 48, 1600),
    ]
    finished_df = spark.sql(
        "SELECT 1L race_id, 'finished' sail, NULL::timestamp_ntz arrived_at"
    )
    retired_df = spark.sql("SELECT 1L race_id, 'retired' sail")
    silver_df = make_df(spark, "silver_reports", make_silver_rows(reports))
    assert_rows_equal(
        finishes.estimate_finish_times(silver_df, finished_df, retired_df).select(
            "sail", "hours_to_go"
        ),
        [("racing", 10.0), ("typo", 20.0)],
    )


def test_name_discovery_recovers_held_out_names(spark, archive_dir):
    names_df, bronze_df = (
        read_table(spark, archive_dir, n) for n in ("long_names", "bronze_rows")
    )
    known_df = names_df.where(F.crc32(F.substring_index("sailor", " ", 1)) % 2 == 0)
    discovered = {
        row.sailor for row in names.discover_long_names(bronze_df, known_df).collect()
    }

    sql = """SELECT sailor FROM (
        SELECT (SELECT max(sailor) FROM long_names WHERE starts_with(skipper_boat, sailor || ' '))
            AS sailor FROM bronze_rows) GROUP BY sailor HAVING count(sailor) >= 3"""
    known_names = {row.sailor for row in known_df.collect()}
    held_out = {name for (name,) in to_tuples(run_sql(sql, archive_dir))} - known_names
    assert len(held_out) > 20 and not discovered & known_names
    assert len(discovered & held_out) >= 0.9 * len(held_out)
    overlong = {
        name
        for name in discovered - held_out
        if any(name.startswith(f"{h} ") for h in held_out)
    }
    assert len(overlong) <= 0.1 * len(held_out)


def test_name_discovery_uses_team_changes_for_names_without_particles(spark):
    cells_by_race = {
        1: (
            "Eva Maria Holm Red Wing",
            "Bo Lind Blue Kite",
            "EVA MARIA HOLM RED WING",
            None,
        ),
        2: (
            "Eva Maria Holm Sea Fox",
            "Bo Lind Blue Star",
            "Al Roy Blue Auk",
            "Cy Orr Blue Oar",
        ),
    }
    rows = [
        row
        for race, texts in cells_by_race.items()
        for row in bronze_rows(
            f"{race}.csv", [boat(skipper_boat=text) for text in texts] * 2, race
        )
    ]
    empty_names_df = empty_dataframe(spark, "sailor string")
    discovered_df = names.discover_long_names(
        make_df(spark, "bronze_rows", rows), empty_names_df
    )
    assert_rows_equal(discovered_df, [("Eva Maria Holm", 3, 2, 4, "teams")])


def test_name_discovery_handles_whole_cell_names_and_any_word_count(spark):
    long_name = "Ana van de van de van de van Berg"
    texts = ("Eva van Holm", f"{long_name} {'Team ' * 1000}", "Bo Lind van Kite")
    rows = bronze_rows("a.csv", [boat(skipper_boat=text) for text in texts] * 3)
    known_df = make_df(
        spark,
        "long_names",
        [{"sailor": f"{name} van de Roy"} for name in ("Al", "Cy", "Di")],
    )
    discovered_df = names.discover_long_names(
        make_df(spark, "bronze_rows", rows), known_df
    )
    assert_rows_equal(
        discovered_df.select("sailor", "words"), [("Eva van Holm", 3), (long_name, 9)]
    )
