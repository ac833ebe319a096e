"""Known-answer and property-based tests for column functions. Malformed inputs are synthetic."""

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import KEY_B, boat, bronze_rows, file_name, make_df
from tests.compare import assert_rows_equal, to_tuples
from wakeline.functions import cells, clock, geo, identity, keys, parsing
from wakeline.operators.typed import to_published_schema, to_silver, with_snapshot_key
from wakeline.runtime import settings
from wakeline.schemas import BRONZE_COLUMNS

NAN = math.nan


def f32(value):
    return float(np.float32(value))


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select("text", function(F.col("text")))


def boats_to_silver(spark, boats):
    bronze_df = make_df(spark, "bronze_rows", bronze_rows(file_name(KEY_B), boats))
    return to_silver(with_snapshot_key(bronze_df))


KNOWN_ANSWERS = {
    parsing.parse_coordinate: {
        "33°30.00'S": -33.5,
        "151°12.60'E": f32(151.21),
        "10°30'15\"S": -10.5,
        "10°30'S°9": -10.5,
        "-10°30'N": -9.5,
        "95°75.00'N": 96.25,
        **dict.fromkeys(
            ("10°30", "10°30'w", "10°30'S ", "10°30,5'N", " 1e1 °30", "10°30°S"), 10.5
        ),
        **dict.fromkeys(
            (None, "", "10°", "1030N", "x°30'N", "10° 30'N", "10°1.2.3'N"), NAN
        ),
    },
    parsing.parse_heading: {
        "245.7°": 245,
        "0.99999999999999999999": 0,
        "-5.9°": -5,
        "-.5": 0,
        " 4°00. ": 400,
        "-2147483648": -(2**31),
        **dict.fromkeys((None, "", ".", "-", "N", "1e2", "2147483648", "5\n", "\t5")),
    },
    parsing.parse_measure: {
        "-1.2 kts": f32(1.2),
        "1,5 kts": 15.0,
        "24 100.5 nm": 24100.5,
        "1e2": 12.0,
        **dict.fromkeys((None, "-", ".", "1.2.3")),
    },
    parsing.arrival_time: {
        "30/03/2025 02:30:59 FR": datetime(2025, 3, 30, 2, 30, 59),
        **dict.fromkeys(
            ("30/02/2025 10:00:00", "1/03/2025 10:00:00", "01/03/2025 10:00:60")
        ),
    },
    identity.nation_code: {"FRA FRA 85": "FRA", " FRA": "", None: None},
    identity.sail_number: {
        "FRA FRA 85 X": "FRA 85",
        "FRA FRA85": "FRA85",
        "FRA": "",
        None: "",
    },
    cells.clean_header: {"a\r\nb": "a b", "a\n\nb": "a b", "\ta\n": "a"},
    cells.clean_cell: {"a\r\nb": "a b", "a\n\nb": "a  b", "\xa0\ta \n": "a"},
    cells.null_tokens: {"N/A": None, "": None, "nan": None, " N/A": " N/A", "na": "na"},
    keys.object_key: {"https://gale.example/a/b.xlsx": "b.xlsx", "b": "b", "a/": ""},
    keys.bronze_key: {
        "a.xlsx": "a.csv",
        "a.xlsx.xlsx": "a.csv.csv",
        "a.XLSX": "a.XLSX",
    },
    keys.snapshot_key: {
        f"resent/{file_name(KEY_B)}.tmp": KEY_B,
        **dict.fromkeys(
            ("notes.csv", file_name(KEY_B).upper(), file_name(KEY_B, "xlsx"))
        ),
    },
    keys.key_to_time: {
        "20250330_023000": datetime(2025, 3, 30, 2, 30),
        **dict.fromkeys(
            ("tbd", "20250230_000000", "20250101_240000", "20250101_000060")
        ),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", KNOWN_ANSWERS)
def test_known_answers(spark, function, ansi):
    expected = KNOWN_ANSWERS[function]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows_equal(
            apply_to_texts(spark, function, list(expected)), list(expected.items())
        )


def test_report_time_uses_file_date_without_rollover(spark):
    expected = {
        "00:30 FR": datetime(2024, 11, 10, 0, 30),
        **dict.fromkeys(("9:30", "24:00", None)),
    }
    times_df = apply_to_texts(
        spark, lambda text: parsing.report_time(F.lit("20241110"), text), list(expected)
    )
    assert_rows_equal(times_df, list(expected.items()))


def test_coordinates_match_float32_arithmetic_at_every_step(spark):
    coordinates = [
        (degrees, f"{n / 100:05.2f}")
        for degrees in (0, 1, 46, 179)
        for n in range(6000)
    ]
    expected = {
        f"{degrees:02}°{minutes}'W": -float(
            np.float32(degrees) + np.float32(minutes) / 60
        )
        for degrees, minutes in coordinates
    }
    assert (
        dict(to_tuples(apply_to_texts(spark, parsing.parse_coordinate, list(expected))))
        == expected
    )


def test_full_row_matches_published_schema(spark):
    (row,) = to_published_schema(boats_to_silver(spark, [boat()])).collect()
    assert row.__fields__[0] == "rank"
    assert row.__fields__[-5:] == ["Sailor", "Team", "Nation", "Sail", "Time in France"]
    assert tuple(row) == (
        *("1", f32(46.407665), f32(-1.8366667)),
        *(
            245,
            12.5,
            11.0,
            f32(6.3),
            240,
            12.0,
            10.5,
            48.0,
            238,
            11.5,
            10.0,
            276.0,
            24100.5,
            0.0,
        ),
        *("Ana Silva", "Red Wing", "POR", "POR 12", datetime(2024, 11, 10, 14, 30)),
    )


def test_long_names_match_whole_words_only(spark):
    expected = {
        "Jean Le Cam Blue Water": ("Jean Le Cam", "Blue Water"),
        "Denis Van Weynbergh North Star": ("Denis Van Weynbergh", "North Star"),
        "Jean Leroy Fast Boat": ("Jean Leroy", "Fast Boat"),
        "Ana de Silva Red": ("Ana de", "Silva Red"),
        "Solo": ("Solo", ""),
        None: ("", ""),
    }
    silver_df = boats_to_silver(spark, [boat(skipper_boat=cell) for cell in expected])
    assert_rows_equal(silver_df.select("sailor", "team"), list(expected.values()))


@example_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("0123456789°.,:'-+eSW \n"), min_size=40, max_size=60)
)
def test_silver_conversion_never_raises_or_drops_rows(spark, texts):
    rows = boats_to_silver(
        spark, [[text] * len(BRONZE_COLUMNS) for text in texts]
    ).collect()
    assert len(rows) == len(texts)
    assert all(
        None not in (row.latitude, row.sailor, row.team, row.sail) for row in rows
    )


@pytest.mark.parametrize("zone", ["Europe/Paris", "UTC", "Australia/Lord_Howe"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    def shift_across_dst_gap(key):
        start = keys.key_to_time(key)
        end = clock.add_hours(start, F.lit(1.25))
        floored = clock.from_epoch_hour(clock.to_epoch_hour(end))
        hours = clock.hours_between(start, end)
        return F.concat_ws(" ", keys.time_to_key(end), keys.time_to_key(floored), hours)

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        ((_, result),) = to_tuples(
            apply_to_texts(spark, shift_across_dst_gap, ["20250330_011500"])
        )
    assert result == "20250330_023000 20250330_020000 1.25"


@pytest.mark.parametrize(
    ("start", "end", "degrees", "bearing"),
    [
        ((0, 179.5), (0, -179.5), 1, 90),
        ((10, 5), (-20, 5), 30, 180),
        ((0, 0), (0, -90), 90, 270),
    ],
)
def test_great_circle_distance_and_bearing(spark, start, end, degrees, bearing):
    a, b = (
        F.expr(f"struct({lat}D latitude, {lon}D longitude)")
        for lat, lon in (start, end)
    )
    result_df = spark.range(1).select(geo.distance_nm(a, b), geo.initial_bearing(a, b))
    assert_rows_equal(
        result_df, [(math.radians(degrees) * geo.EARTH_RADIUS_NM, float(bearing))]
    )
