"""Bronze jobs and reports over a directory of raw tables. Jobs write to a scratch lakehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.bronze import bar_files, responses, runs
from tidebook.silver.prices import clean_prices
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw


def _load_runs_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "ingest_runs"), read_raw(
        spark, data_dir, "feed_responses"
    )


def run_argument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the mode, dates and tickers of each ingest run."""
    return runs.build_run_report(read_raw(spark, data_dir, "ingest_runs"))


def planned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed requests a downloader must make for the accepted runs."""
    return runs.plan_requests(read_raw(spark, data_dir, "ingest_runs"))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests still pending for interrupted or failed runs."""
    return runs.find_pending_requests(*_load_runs_and_responses(spark, data_dir))


def run_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned prices for each accepted run's tickers and date range."""
    prices = clean_prices(read_raw(spark, data_dir, "price_bars"), "volume")
    return runs.get_prices_for_runs(read_raw(spark, data_dir, "ingest_runs"), prices)


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return all failed feed responses."""
    failed = responses.get_failed_responses(read_raw(spark, data_dir, "feed_responses"))
    return Lakehouse.scratch(spark).log("rejected_responses", failed)


def read_bar_files(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Parse single-bar JSON files into typed rows, optionally for a range of date partitions."""
    files = read_raw(spark, data_dir, "bar_files")
    return bar_files.read_bars(Lakehouse.scratch(spark), files, start, end)


def compact_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the single-bar files by date and summarise the verified output."""
    return bar_files.compact(
        Lakehouse.scratch(spark), read_raw(spark, data_dir, "bar_files")
    )


def bar_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the bar files to detect schema drift."""
    return bar_files.profile_json_fields(read_raw(spark, data_dir, "bar_files"))
