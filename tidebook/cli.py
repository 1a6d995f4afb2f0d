"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tidebook.bronze import bar_files, landing
from tidebook.bronze.stored import stored_bars
from tidebook.catalog import discover_queries
from tidebook.conventions import BENCHMARK
from tidebook.gold import integrity, views
from tidebook.gold.dimensions import write_security_details
from tidebook.gold.schema import StarSchema
from tidebook.plans.backfill import rebuild_gold, run_backfill, run_from_feed
from tidebook.plans.batches import get_batch_log, load_in_batches
from tidebook.plans.refresh import (
    run_daily,
    run_holdings_merge,
    run_payload_merge,
    run_restatement,
)
from tidebook.quality import impact
from tidebook.session import build_session
from tidebook.silver import holdings, prices
from tidebook.silver.securities import store_sector_history
from tidebook.silver.validation import validate_prices
from tidebook.sources.files import list_files, read_holdings_csv
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw
from tidebook.streaming.feed import LandingMonitor, ResponseBars
from tidebook.streaming.figures import PortfolioValues, SecurityDrawdowns
from tidebook.streaming.runner import read_raw_stream
from tidebook.streaming.silver import CurrentHoldings, PriceCorrections, SilverPrices

STREAMS = {
    job.name: job
    for job in (
        ResponseBars,
        LandingMonitor,
        SilverPrices,
        PriceCorrections,
        CurrentHoldings,
        PortfolioValues,
        SecurityDrawdowns,
    )
}

OPTIONS = {
    "--raw": {"required": True, "help": "folder of raw tables"},
    "--folder": {"required": True, "help": "folder of input files"},
    "--day": {"required": True, "type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "--start": {"type": date.fromisoformat, "help": "first date to load"},
    "--end": {"type": date.fromisoformat, "help": "last date to load"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "stamp for the rows (default: now)",
    },
    "--benchmark": {
        "default": BENCHMARK,
        "help": "benchmark ticker (default: %(default)s)",
    },
    "--load": {"default": "all", "help": "name of this load's partition in the logs"},
    "--strict": {
        "action": "store_true",
        "help": "also refuse blank and non-finite values",
    },
    "--max-batches": {"type": int, "help": "stop after this many months"},
    "--job": {"required": True, "choices": list(STREAMS)},
    "--every": {"help": "keep polling at this interval, such as '1 minute'"},
    "--buckets": {
        "type": int,
        "default": 16,
        "help": "parts of a job's state; fixed for its life",
    },
    "--name": {"required": True, "choices": list(views.VIEWS)},
    "--output": {"help": "write the result to this new Parquet folder"},
}


def land_tables(lake: Lakehouse, args: Namespace) -> None:
    """Land the raw bar and holdings tables in Bronze as JSON and CSV."""
    landing.land_bar_log(lake, read_raw(lake.spark, args.raw, "price_bars"))
    landing.land_holding_lines(lake, read_raw(lake.spark, args.raw, "raw_holdings"))


def land_responses(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Land the downloaded responses of backfill and daily runs in Bronze."""
    inputs = [
        read_raw(lake.spark, args.raw, name)
        for name in ("ingest_runs", "feed_responses")
    ]
    landing.land_daily_payloads(lake, *inputs, args.benchmark, args.load)
    return landing.land_backfills(lake, *inputs, args.benchmark, args.load).report


def compact_bars(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Compact an archive of single-bar files into a few files per date."""
    return bar_files.compact(lake, list_files(lake.spark, args.folder))


def silver_prices(lake: Lakehouse, args: Namespace) -> None:
    """Load Silver prices from the Bronze bar partitions."""
    prices.load_prices(lake, args.run_time, args.start, args.end, args.strict)


def silver_holdings(lake: Lakehouse, args: Namespace) -> None:
    """Load Silver holdings from the Bronze CSV directory."""
    holdings.load_holdings(lake, args.run_time, args.strict)


def price_batches(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Load Silver prices in monthly batches, resuming after the last completed batch."""
    load_in_batches(lake, stored_bars(lake), args.run_time, args.max_batches)
    return get_batch_log(lake).read()


def validate(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Run the spot checks on Silver prices."""
    return validate_prices(lake, args.day, args.benchmark)


def gold(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild all six Gold tables from Silver."""
    rebuild_gold(
        StarSchema.open(lake), lake.prices.read(), lake.holdings.read(), args.benchmark
    )


def backfill(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Run the full historical backfill from Bronze to Gold."""
    return run_backfill(
        StarSchema.open(lake), args.run_time, args.start, args.end, args.benchmark
    )


def from_feed(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Land feed responses and portfolio files, and load Silver and Gold from them."""
    table_names = ("ingest_runs", "feed_responses", "holding_files")
    inputs = [read_raw(lake.spark, args.raw, name) for name in table_names]
    return run_from_feed(StarSchema.open(lake), *inputs, args.run_time, args.benchmark)


def daily(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Load one day's Bronze bar partition into Silver and Gold."""
    bars = stored_bars(lake, (args.day, args.day))
    return run_daily(
        StarSchema.open(lake), bars, args.day, args.run_time, args.benchmark
    )


def preview(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Show what the raw price corrections would change, without applying them."""
    corrections = read_raw(lake.spark, args.raw, "price_corrections")
    return impact.preview_corrections(
        lake.prices.read(), lake.holdings.read(), corrections
    )


def restate(lake: Lakehouse, args: Namespace) -> None:
    """Apply the raw price corrections to Silver and Gold."""
    corrections = read_raw(lake.spark, args.raw, "price_corrections")
    run_restatement(
        StarSchema.open(lake), corrections, args.run_time, args.benchmark, args.load
    )


def merge_payloads(lake: Lakehouse, args: Namespace) -> None:
    """Upsert an archive of daily payload files into Silver and Gold."""
    files = list_files(lake.spark, args.folder)
    run_payload_merge(
        StarSchema.open(lake), files, args.run_time, args.benchmark, args.load
    )


def merge_landed(lake: Lakehouse, args: Namespace) -> None:
    """Upsert the daily payloads landed in Bronze into Silver and Gold."""
    files = landing.landed_payload_files(lake, args.start, args.end)
    run_payload_merge(
        StarSchema.open(lake), files, args.run_time, args.benchmark, args.load
    )


def merge_holdings(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Upsert a directory of new holdings CSV files into Silver and Gold."""
    raw_rows = read_holdings_csv(lake.spark, args.folder)
    origins = run_holdings_merge(
        StarSchema.open(lake), raw_rows, args.run_time, args.benchmark
    )
    return origins.groupBy("origin").count()


def sectors(lake: Lakehouse, args: Namespace) -> None:
    """Write the sector history and the enriched security dimension."""
    profiles = read_raw(lake.spark, args.raw, "security_profiles")
    store_sector_history(lake, profiles)
    write_security_details(
        lake, StarSchema.open(lake).securities.read(), profiles, args.benchmark
    )


def audit(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Check the key, not-null, length and foreign key constraints of all Gold tables."""
    return integrity.audit(StarSchema.open(lake))


def publish(lake: Lakehouse, _: Namespace) -> None:
    """Register Silver, Gold and the KPI views in the catalog, and print the database names."""
    star = StarSchema.open(lake)
    views.define_views(star)
    print(lake.silver_database, star.database)


def view(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Read one of the KPI views over the Gold tables."""
    return views.read_view(StarSchema.open(lake), args.name)


def stream(lake: Lakehouse, args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    cls = STREAMS[args.job]
    job = (
        cls(lake, args.buckets)
        if cls in (CurrentHoldings, SecurityDrawdowns)
        else cls(lake)
    )
    job.start(
        read_raw_stream(lake.spark, args.folder, job.source), args.every
    ).awaitTermination()


JOBS = {
    land_tables: "--raw",
    land_responses: "--raw --benchmark --load",
    compact_bars: "--folder",
    silver_prices: "--run-time --start --end --strict",
    silver_holdings: "--run-time --strict",
    price_batches: "--run-time --max-batches",
    validate: "--day --benchmark",
    gold: "--benchmark",
    backfill: "--run-time --start --end --benchmark",
    from_feed: "--raw --run-time --benchmark",
    daily: "--day --run-time --benchmark",
    preview: "--raw --output",
    restate: "--raw --run-time --benchmark --load",
    merge_payloads: "--folder --run-time --benchmark --load",
    merge_landed: "--start --end --run-time --benchmark --load",
    merge_holdings: "--folder --run-time --benchmark",
    sectors: "--raw --benchmark",
    audit: "",
    publish: "",
    view: "--name --output",
    stream: "--job --folder --every --buckets",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidebook")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")

    query = subparsers.add_parser(
        "query", help="Run a query on raw tables or on a lakehouse."
    )
    query.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    source = query.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help=OPTIONS["--raw"]["help"])
    source.add_argument(
        "--lake", help="root folder of a lakehouse, for the analytics reports"
    )
    query.add_argument("--output", **OPTIONS["--output"])

    for job, options in JOBS.items():
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        command.add_argument(
            "--lake", required=True, help="root folder of the lakehouse"
        )
        for option in options.split():
            command.add_argument(option, **OPTIONS[option])
        command.set_defaults(run=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of any result, or write it to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "query"
        and args.lake
        and args.name not in discover_queries("analytics")
    ):
        parser.error(f"{args.name} reads raw tables; give it --raw")
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:28}{function.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    spark = build_session(f"tidebook {args.command}")
    if args.command == "query":
        result = discover_queries()[args.name](
            spark, args.raw or Lakehouse.under(spark, args.lake)
        )
    else:
        result = args.run(Lakehouse.under(spark, args.lake), args)

    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=40)
