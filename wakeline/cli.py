"""The command line: one sub-command per job, for a scheduler to call."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.manifest import DEFAULT_STEP_HOURS
from wakeline.operators.races import DEFAULT_RACE, races_by_feed, single_race
from wakeline.plans import convert, download, inventory, load, publish, upkeep
from wakeline.plans.curate import CuratedReports
from wakeline.plans.lake import Lake, site_to_silver
from wakeline.queries.catalog import all_queries
from wakeline.sources.silver import DEFAULT_LAYOUT, LAYOUTS, SilverTable
from wakeline.sources.tables import TABLE_SCHEMAS
from wakeline.sources.web import LiveSite
from wakeline.streaming.layers import (
    DEFAULT_BATCH_BYTES,
    stream_to_bronze,
    stream_to_silver,
)
from wakeline.streaming.live import LiveLeaderboard, ReportingSessions

Arguments = argparse.Namespace

_LIVE_TABLES = {"leaderboard": LiveLeaderboard, "sessions": ReportingSessions}
_NAMES_HELP = "text file of names with more than two words"
_EVERY_HELP = "keep streaming, with a trigger such as '5 minutes'"


def _load_feeds(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.feeds:
        return spark.read.schema(TABLE_SCHEMAS["feeds"]).parquet(args.feeds)
    feed = (1, DEFAULT_RACE, *args.feed, args.step_hours)
    return spark.createDataFrame([feed], TABLE_SCHEMAS["feeds"])


def _site(args: Arguments) -> LiveSite:
    return LiveSite(timeout_seconds=args.timeout, max_concurrent=args.max_concurrent)


def _read_long_names(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return spark.read.text(args.long_names).toDF("sailor") if args.long_names else None


def _build_load_options(spark: SparkSession, args: Arguments) -> load.LoadOptions:
    return load.LoadOptions(
        races=races_by_feed(_load_feeds(spark, args)) if args.feeds else single_race,
        long_names=_read_long_names(spark, args),
        layout=args.layout,
        gold=args.lake.gold if args.gold else None,
    )


def _build_stream_options(args: Arguments) -> dict:
    return {"every": args.every, "batch_bytes": args.batch_bytes}


def _download(spark: SparkSession, args: Arguments) -> None:
    """Fetch the pending leaderboards into staging."""
    standing = download.download_snapshots(
        _load_feeds(spark, args),
        args.lake.staging,
        args.lake.state,
        _site(args),
        batch_size=args.batch,
    )
    standing.groupBy("outcome").count().show()


def _convert(spark: SparkSession, args: Arguments) -> None:
    """Turn staged workbooks into bronze CSV files."""
    places = (args.lake.staging, args.lake.bronze, args.lake.state)
    if args.stream or args.every:
        stream_to_bronze(
            spark, *places, **_build_stream_options(args)
        ).awaitTermination()
    else:
        receipts = convert.workbooks_to_bronze(spark, *places, again=args.again)
        receipts.groupBy("verdict").count().show()


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load new bronze files into silver."""
    places = (args.lake.bronze, args.lake.silver, args.lake.state)
    options = _build_load_options(spark, args)
    if args.stream or args.every:
        stream_to_silver(
            spark, *places, options, **_build_stream_options(args)
        ).awaitTermination()
    else:
        files = load.incremental_load(spark, *places, args.waterline, options)
        print(f"Loaded {files.count()} files.")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge late and corrected bronze files into silver."""
    places = (args.lake.bronze, args.lake.silver, args.lake.state)
    files = load.backfill_silver(spark, *places, _build_load_options(spark, args))
    files.groupBy("origin", "differs").count().show()


def _run(spark: SparkSession, args: Arguments) -> None:
    """Download, convert and load in one go."""
    options = _build_load_options(spark, args)
    files = site_to_silver(
        _load_feeds(spark, args), args.lake.root, _site(args), options
    )
    print(f"Loaded {files.count()} files.")


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table in the gold folder current from silver."""
    table = _LIVE_TABLES[args.table](spark, f"{args.lake.gold}/{args.table}")
    table.follow(
        SilverTable(spark, args.lake.silver).stream(), args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Write silver without copies and in larger files to a new location."""
    upkeep.compact_silver(
        SilverTable(spark, args.lake.silver).read(), args.target, args.layout
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write silver under its published column titles to a new location."""
    upkeep.export_leaderboard(SilverTable(spark, args.lake.silver).read(), args.target)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Deliver a table of bronze rows into a plain Parquet table for outside readers."""
    delivery = spark.read.schema(TABLE_SCHEMAS["bronze_rows"]).parquet(args.delivery)
    times = publish.refresh_published(
        delivery, args.table, args.lake.state, _read_long_names(spark, args)
    )
    print(f"Touched {times.count()} report times.")


def _curate(spark: SparkSession, args: Arguments) -> None:
    """Build cleaned, ranked reports and a dimension of boats in the gold folder."""
    CuratedReports(spark, args.lake.gold).build(
        SilverTable(spark, args.lake.silver).read()
    )


def _catalogue(spark: SparkSession, args: Arguments) -> None:
    """Bring the catalogue of all objects in staging and bronze up to date."""
    lake = args.lake
    objects = inventory.catalogue_lake(spark, lake.staging, lake.bronze, lake.catalogue)
    objects.groupBy("layer").count().show()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a dataset folder."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _add_download_options(job: argparse.ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--feeds", help="Parquet table of feeds")
    source.add_argument(
        "--feed", nargs=3, metavar=("URL_TEMPLATE", "START_KEY", "END_KEY")
    )
    job.add_argument(
        "--step-hours", type=int, default=DEFAULT_STEP_HOURS, help="for --feed"
    )
    job.add_argument(
        "--timeout", type=float, default=LiveSite.timeout_seconds, help="seconds"
    )
    job.add_argument("--max-concurrent", type=int, default=LiveSite.max_concurrent)


def _add_load_options(job: argparse.ArgumentParser) -> None:
    job.add_argument("--long-names", help=_NAMES_HELP)
    job.add_argument("--layout", choices=LAYOUTS, default=DEFAULT_LAYOUT)
    job.add_argument(
        "--gold", action="store_true", help="keep the gold tables current too"
    )


def _add_mode_options(
    job: argparse.ArgumentParser, batch_option: str, **details: str
) -> None:
    mode = job.add_mutually_exclusive_group()
    mode.add_argument(batch_option, **details)
    mode.add_argument(
        "--stream", action="store_true", help="take each unseen file, then stop"
    )
    mode.add_argument("--every", metavar="INTERVAL", help=_EVERY_HELP)
    job.add_argument(
        "--batch-bytes", type=int, default=DEFAULT_BATCH_BYTES, help="for streams"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(job: Callable, on_lake: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        if on_lake:
            added.add_argument("lake", type=Lake, help="the lake's root folder or URI")
        return added

    run = command(_run)
    _add_download_options(run)
    _add_load_options(run)

    fetch = command(_download)
    _add_download_options(fetch)
    fetch.add_argument(
        "--batch", type=int, help="request only so many URLs of each feed"
    )

    _add_mode_options(
        command(_convert),
        "--again",
        action="store_true",
        help="redo converted workbooks",
    )

    loading = command(_load)
    backfill = command(_backfill)
    _add_mode_options(
        loading, "--waterline", help="load above this key instead of the stored marks"
    )
    for job in (loading, backfill):
        job.add_argument(
            "--feeds", help="Parquet table of feeds, to tell the races apart"
        )
        _add_load_options(job)

    follow = command(_follow)
    follow.add_argument("table", choices=_LIVE_TABLES)
    follow.add_argument("--every", metavar="INTERVAL", help=_EVERY_HELP)

    compact = command(_compact)
    export = command(_export)
    compact.add_argument("--layout", choices=LAYOUTS, default=upkeep.COMPACT_LAYOUT)
    for job in (compact, export):
        job.add_argument("target", help="a location that does not exist yet")

    publishing = command(_publish)
    publishing.add_argument("delivery", help="Parquet table of bronze rows")
    publishing.add_argument("table", help="the published table's location")
    publishing.add_argument("--long-names", help=_NAMES_HELP)

    command(_curate)
    command(_catalogue)

    query = command(_query, on_lake=False)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="folder with a Parquet table for each stage")
    query.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(
        SparkSession.builder.appName(f"wakeline {args.command}").getOrCreate(), args
    )
