"""End-to-end pipelines that load a folder of raw tables into a scratch lakehouse."""

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tidebook.conventions import (
    KPI_COLUMNS,
    PRICE_KEY,
    PRICE_VALUE_COLUMNS,
    SNAPSHOT_KEY,
    TRIAL_RUN_TIME,
    UNKNOWN,
)
from tidebook.functions.text import parse_leading_date
from tidebook.gold.schema import StarSchema
from tidebook.operators.skew import broadcast_if_small
from tidebook.plans.batches import get_batch_log, load_in_batches
from tidebook.session import run_concurrently, get_parallelism, materialize
from tidebook.silver.holdings import clean_holdings, store_holdings
from tidebook.silver.prices import (
    clean_prices,
    with_ingestion_metadata,
    store_prices,
    valid_bars,
)
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw

UPLOAD_CUT_OFF = datetime(2024, 4, 1, tzinfo=UTC)
RERUN_DAYS = (date(2024, 1, 10), date(2024, 6, 28))

_VIEW_POSITIONS_PER_TASK = 1_000_000


def _read_bars_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "price_bars"), read_raw(
        spark, data_dir, "raw_holdings"
    )


def _build_scratch_star_schema(
    spark: SparkSession, bars: DataFrame, lines: DataFrame
) -> StarSchema:
    """Create a scratch lakehouse, load its Silver tables and return its empty star schema."""
    lake = Lakehouse.scratch(spark)
    star_schema, *_ = run_concurrently(
        spark,
        lambda: StarSchema.open(lake),
        lambda: store_prices(lake, bars),
        lambda: store_holdings(lake, lines),
    )
    return star_schema


def backfill_resume_run(
    spark: SparkSession, data_dir: str, stop_after: int = 3
) -> DataFrame:
    """Load ``stop_after`` monthly batches, resume to load the rest, and return the batch log."""
    lake = Lakehouse.scratch(spark)
    bars = read_raw(spark, data_dir, "price_bars")
    load_in_batches(lake, bars, max_batches=stop_after)
    load_in_batches(lake, bars)
    return get_batch_log(lake).read()
