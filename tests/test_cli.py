"""End-to-end CLI tests, from a mocked site to an exported table."""

from tests.builders import (
    KEY_A,
    KEY_B,
    boat,
    file_name,
    sheet,
    make_workbook,
    write_files,
)
from tests.compare import assert_rows_equal
from wakeline import cli
from wakeline.sources.web import LiveSite
from wakeline.streaming.live import LiveLeaderboard


def test_runs_pipeline_stage_by_stage(spark, lake, tmp_path, monkeypatch, capsys):
    body = make_workbook(sheet([boat(skipper_boat="Ida van Dorn Kite")]))
    monkeypatch.setattr(
        cli, "_site", lambda _: LiveSite(get=lambda _url, _timeout: (200, body))
    )
    write_files(tmp_path, {"names.txt": "Ida van Dorn\n"})
    url_template = f"https://gale.example/{file_name('{}', 'xlsx')}"

    cli.main(["download", lake.root, "--feed", url_template, KEY_A, KEY_B])
    cli.main(["convert", lake.root, "--stream"])
    cli.main(["load", lake.root, "--long-names", f"{tmp_path}/names.txt"])
    assert "Loaded 2 files." in capsys.readouterr().out
    cli.main(["export", lake.root, f"{tmp_path}/export"])
    exported_df = spark.read.parquet(f"{tmp_path}/export")
    assert_rows_equal(
        exported_df.select("Sailor", "Team"), [("Ida van Dorn", "Kite")] * 2
    )

    cli.main(["follow", lake.root, "leaderboard"])
    leaderboard_df = LiveLeaderboard(spark, f"{lake.gold}/leaderboard").read()
    assert_rows_equal(
        leaderboard_df.select("sail", "place", "file_ts"), [("POR 12", 1, KEY_B)]
    )


def test_runs_query_by_name(spark, sample_dir, tmp_path):
    cli.main(["query", "sheet_layouts", sample_dir, "--output", f"{tmp_path}/layouts"])
    assert "verdict" in spark.read.parquet(f"{tmp_path}/layouts").columns
