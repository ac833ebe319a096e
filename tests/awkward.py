"""A small synthetic dataset of mostly edge cases, with deliberately corrupted text.

It contains many ties, duplicates and nulls, and covers the poles, the antimeridian, both DST
transitions, invalid dates, and file names with special characters.
"""

import math
import random
from datetime import datetime, timedelta

from tests.builders import (
    FOOTER_ROWS,
    HEADER_ROW,
    boat,
    bronze_rows,
    make_csv_text,
    file_name,
    sheet,
    sheet_rows,
    make_workbook,
)
from wakeline.schemas import HEADING_COLUMNS, MEASURE_COLUMNS, POSITION_COLUMNS

NAN, INF = math.nan, math.inf

SNAPSHOT_KEYS = (
    *("20241026_220000", "20241027_020000", "20241027_060000", "20241027_220000"),
    *("20241028_020000", "20250329_020000", "20250329_220000", "20250330_020000"),
    *("20250330_100000", "20250330_220000", "20250331_020000", "20250230_100000"),
)

LONG_NAMES = ("Ida van Dorn", "Ida van Dorn Berg", "Ida van Dorn", "Solo", "Ó  Ruadh")

_FEEDS = ("gale", "resent/gale", "_a+b 100%25", "é:[x]{1}*/.海")

_DIRTY_CELLS = {
    "rank_text": (
        "RET",
        " RET ",
        "ret",
        "DNF\n",
        "ARV",
        "1 ARV",
        "N/A",
        " N/A",
        "\xa0",
        "",
        None,
    ),
    "nationality_sail": (
        "FRA",
        "FRA FRA85",
        "FRA  85",
        "FRA FRA 85 X",
        " FRA",
        "POR por 1",
        None,
    ),
    "skipper_boat": (
        *(
            "Ida van Dorn",
            "Ida van Dorn  Kite ",
            "Ida van Dorn Berg Kite",
            "Ida van Dornier Kite",
        ),
        *(
            "Solo",
            "Solo Run Fast",
            'A "Q" B, C\\',
            "Ó  Ruadh ⛵",
            "A  B",
            "Bo Lind ",
            None,
        ),
        *("Ida van Dorn " + "long " * 300, "Bo Lind " + "a " * 1100),
    ),
    "time_text": (
        "02:30 FR",
        "00:30",
        "23:59:60",
        "9:30 FR",
        "24:00",
        "12:60",
        "١٢:٣٠",
        None,
    ),
    "latitude": (
        *(
            "33°30.00'S",
            "00°00.00'S",
            "10°30'15\"S",
            "10°30'S°9",
            "-10°30'N",
            " 1e1 °.5W",
        ),
        *(
            "95°75.00'N",
            "10°",
            "10° 30'N",
            "10°1.2.3'N",
            "1f°30'N",
            "NaN°1N",
            "10°°S",
            None,
        ),
    ),
    "longitude": ("180°00.00'W", "180°00.01'E", "10°30,5'w", "1030N", None),
    **dict.fromkeys(
        HEADING_COLUMNS,
        (
            "245.7°",
            "-5°",
            "361°",
            " 7.° ",
            "-.5",
            ".",
            "1e2",
            "2147483648",
            "-2147483648",
            None,
        ),
    ),
    **dict.fromkeys(
        MEASURE_COLUMNS, ("-1.2 kts", "1,5", "2 100.5", "1.2.3", "-", "45.", None)
    ),
}

_EDGE_CASE_POSITIONS = (
    (0, 0),
    (0, 180),
    (0, -180),
    (89.95, 20),
    (90, -70),
    (-45, 179.9),
    (-45, -179.9),
)

_SILVER_VALUES = {
    "rank_text": ("1", "2", "02", "3", "10", "1234567890", "x", None),
    **dict.fromkeys(HEADING_COLUMNS, (0, 10, 180, 350, 360, 400, None)),
    **dict.fromkeys(MEASURE_COLUMNS, (0, 0.5, 1, 1.5, 2, 12.3, 45, 46, NAN, INF, None)),
    "dtf": (0, -0.0, -3, 64, 64, 65.5, 130, 900, 1e5, 1e30, NAN, -INF, None),
    "sailor": ("Bo Lind", "Bo Lind", "Ida van Dorn", "Émile Roy", ""),
    "team": ("Kite", "Kite", "Kite", ""),
    "nation_code": ("POR", "FRA", None),
    "sail": ("", "por 1", "É", "～", "😀", *(f"POR {number}" for number in range(14))),
}


def _make_dirty_boat_rows(rng: random.Random) -> list[list]:
    def sample_dirty_cells() -> dict:
        return {
            column: rng.choice(values)
            for column, values in _DIRTY_CELLS.items()
            if rng.random() < 0.3
        }

    boats = [
        boat(rng.randrange(5), **sample_dirty_cells()) for _ in range(rng.randrange(7))
    ]
    return [*boats, [None] * 20] if rng.random() < 0.2 else boats


def _names(rng: random.Random, extension: str) -> list[str]:
    standard_names = [
        file_name(key, extension, feed) for key in SNAPSHOT_KEYS for feed in _FEEDS
    ]
    base = file_name(SNAPSHOT_KEYS[-3], extension)
    nonstandard_names = (
        f"{base}.{extension}",
        f"{base}.tmp",
        f"{base}.gz",
        base.upper(),
        f"notes.{extension}",
    )
    return [
        *rng.sample(standard_names, 24),
        *nonstandard_names,
        file_name("00000000_000000", extension),
    ]


def _make_dirty_sheet(rng: random.Random) -> list[list]:
    finish_times = (
        "27/10/2024 02:30:00 FR",
        "30/03/2025 02:30:00",
        "30/02/2025 10:00:00",
        "?",
        None,
    )
    ranks = ("1\nARV", "2 ARV", "1234567890 ARV", "ARV")
    finishers = [
        [
            rng.choice(ranks),
            f"POR\r\nPOR {number}",
            "Bo Lind\nKite",
            rng.choice(finish_times),
        ]
        for number in range(rng.choice((0, 0, 3)))
    ]
    grid = sheet(_make_dirty_boat_rows(rng), finishers)
    return rng.choice(
        (
            *[grid] * 6,
            [row[:19] for row in grid],
            [*grid[:-1], [None] * 21 + ["x"]],
            [row for row in grid if row is not HEADER_ROW],
            grid[:-3],
            grid[:3],
            [*grid, *FOOTER_ROWS],
            [HEADER_ROW, *grid[1:]],
        )
    )


def _make_dirty_csv(rng: random.Random) -> str:
    boats = [
        [cell and cell.strip("\n") for cell in cells]
        for cells in _make_dirty_boat_rows(rng)
    ]
    return rng.choice(
        (
            *[make_csv_text(boats)] * 3,
            make_csv_text(boats, "\r\n"),
            "\n" + make_csv_text(boats, "\n\n"),
            make_csv_text([cells[:7] for cells in boats]).rstrip("\n"),
            make_csv_text([[*cells, "more"] for cells in boats]),
            'a,b\n"",""," x "\n#1,\\N\n \t\n""\n',
            " \n1,2",
            "",
        )
    )


def _make_silver_values(rng: random.Random, published_at: datetime) -> dict:
    def jitter(coord: float) -> float:
        return rng.choice(
            (*[coord] * 4, coord + rng.randint(-8, 8) / 16, coord - rng.random(), NAN)
        )

    offset_minutes = rng.choice((0, 0, 0, 30, -30, 240, 720, -720, 721, -1410, 0.00001))
    return {
        **{column: rng.choice(values) for column, values in _SILVER_VALUES.items()},
        **dict(zip(POSITION_COLUMNS, map(jitter, rng.choice(_EDGE_CASE_POSITIONS)))),
        "report_time": (
            published_at + timedelta(minutes=offset_minutes)
            if rng.random() < 0.9
            else None
        ),
    }


def _make_silver_reports(rng: random.Random) -> list[dict]:
    rows = []
    for key in (*SNAPSHOT_KEYS, "soon"):
        published_at = datetime.strptime(
            key if key in SNAPSHOT_KEYS[:-1] else SNAPSHOT_KEYS[0], "%Y%m%d_%H%M%S"
        )
        for source_file in (file_name(key, feed=feed) for feed in _FEEDS[:3]):
            lineage = {
                "source_file": source_file,
                "race_id": rng.choice((1, 1, 1, 2)),
                "file_ts": key,
            }
            for row_no in rng.sample(range(200), rng.randrange(24)):
                row = {
                    **lineage,
                    "row_no": row_no,
                    **_make_silver_values(rng, published_at),
                }
                rows += [row] * rng.choice((1, 1, 1, 3))
    return rows


def _make_download_tables(
    rng: random.Random, staged_names: list[str]
) -> dict[str, list[dict]]:
    base_url = "https://gale.example"
    schedules = (
        (SNAPSHOT_KEYS[0], SNAPSHOT_KEYS[4], None),
        (SNAPSHOT_KEYS[5], "20250331_030000", 4),
        (SNAPSHOT_KEYS[7], SNAPSHOT_KEYS[7], 1),
        (SNAPSHOT_KEYS[1], SNAPSHOT_KEYS[0], 24),
        (SNAPSHOT_KEYS[0], SNAPSHOT_KEYS[4], 0),
        (SNAPSHOT_KEYS[4], SNAPSHOT_KEYS[0], -4),
        (SNAPSHOT_KEYS[0], "tbd", 4),
        (SNAPSHOT_KEYS[-1], SNAPSHOT_KEYS[7], 4),
        (SNAPSHOT_KEYS[0], SNAPSHOT_KEYS[1] + "\n", 4),
        (SNAPSHOT_KEYS[0], SNAPSHOT_KEYS[2], 2**31 - 1),
    )
    templates = (
        f"{base_url}/{file_name('{}', 'xlsx')}",
        f"{base_url}/{{}}/latest",
        "{}",
    )
    feeds = [
        dict(
            feed_id=len(schedules) * template_idx + schedule_idx,
            race_id=1,
            url_template=template,
            start_key=start,
            end_key=end,
            step_hours=step,
        )
        for template_idx, template in enumerate(templates)
        for schedule_idx, (start, end, step) in enumerate(schedules)
    ]
    urls = [
        f"{base_url}/{name}"
        for name in (*staged_names, *_names(rng, "xlsx"), "", "..", "a b ", "%")
    ]
    lines = [*urls, "", " \t", "\xa0", "no-slash"]
    queue_specs = {
        3: ("\n", 90),
        4: ("\r\n", 40),
        5: ("\r", 40),
        2: ("", 0),
        99: ("\n", 5),
    }
    queues = [
        {"feed_id": feed_id, "urls": line_end.join(rng.choices(lines, k=line_count))}
        for feed_id, (line_end, line_count) in queue_specs.items()
    ]
    responses = [
        {
            "url": url,
            "attempt": attempt,
            "status": rng.choice((200, 200, 204, 503, None)),
            "body": rng.choice(
                (*[make_workbook(_make_dirty_sheet(rng))] * 4, b"<html>", b"", None)
            ),
        }
        for url in sorted(set(urls))
        for attempt in rng.sample(range(1, 5), 3)
    ]
    return {"feeds": feeds, "url_queues": queues, "site_responses": responses}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_timestamp() -> datetime:
        return datetime(2025, 3, 30, 1) + timedelta(minutes=30 * rng.randrange(8))

    def make_file_row(name: str, content: str | bytes) -> dict:
        race_id = rng.choice((1, 2, 3))
        return dict(
            source_file=name,
            race_id=race_id,
            modified_at=sample_timestamp(),
            content=content,
        )

    valid_workbook = make_workbook(sheet([boat(1), boat(2)]))
    staged_files = {
        name: make_workbook(_make_dirty_sheet(rng)) for name in _names(rng, "xlsx")
    }
    staged_files |= {
        "empty.xlsx": b"",
        "cut.xlsx": valid_workbook[:-40],
        "page.xlsx": b"<html>",
    }
    staged_files[file_name(SNAPSHOT_KEYS[0], "csv.xlsx")] = valid_workbook
    staged_files[file_name(SNAPSHOT_KEYS[0], "xlsx.xlsx")] = make_workbook(
        sheet([boat(3)])
    )
    watermarks = {
        1: (SNAPSHOT_KEYS[1], f"{SNAPSHOT_KEYS[4]}\n", "_", "00000000_000000"),
        2: ("",),
        7: (SNAPSHOT_KEYS[2],),
    }
    return {
        **_make_download_tables(rng, list(staged_files)),
        "silver_reports": _make_silver_reports(rng),
        "staged_files": [
            make_file_row(name, content) for name, content in staged_files.items()
        ],
        "sheet_rows": [
            row
            for name in _names(rng, "xlsx")
            for row in sheet_rows(name, _make_dirty_sheet(rng), rng.choice((1, 2)))
            if rng.random() < 0.97
        ],
        "bronze_files": [
            make_file_row(name, _make_dirty_csv(rng)) for name in _names(rng, "csv")
        ],
        "bronze_rows": [
            row
            for name in _names(rng, "csv")
            for row in bronze_rows(
                name,
                _make_dirty_boat_rows(rng),
                rng.choice((1, 1, 2, 3)),
                modified_at=sample_timestamp(),
            )
        ],
        "waterlines": [
            {"race_id": race_id, "mark": watermark, "stored_at": sample_timestamp()}
            for race_id, race_watermarks in watermarks.items()
            for watermark in race_watermarks
        ],
        "long_names": [{"sailor": name} for name in LONG_NAMES],
    }
