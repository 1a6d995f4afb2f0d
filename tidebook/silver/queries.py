"""Silver jobs that run end to end on a folder of raw tables, using a scratch lakehouse."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from tidebook.conventions import (
    BENCHMARK,
    PRICE_KEY,
    PRICE_VALUE_COLUMNS,
    TRIAL_RUN_TIME,
)
from tidebook.silver.adjustments import readjust
from tidebook.silver.holdings import load_holdings, merge_uploads, store_holdings
from tidebook.silver.prices import load_prices, store_prices
from tidebook.silver.validation import validate_prices
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw

SPOT_CHECK_DAY = date(2024, 1, 10)
UPLOAD_CUT_OFF = datetime(2024, 4, 1, tzinfo=UTC)


def _build_lakehouse_with_prices(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse and load its Silver prices from the raw bars."""
    lake = Lakehouse.scratch(spark)
    store_prices(lake, read_raw(spark, data_dir, "price_bars"))
    return lake


def silver_validation_job(
    spark: SparkSession,
    data_dir: str,
    trade_date: date = SPOT_CHECK_DAY,
    ticker: str = BENCHMARK,
    limit: int = 5,
) -> DataFrame:
    """Load Silver prices and spot-check coverage, one trade date and one ticker's latest prices."""
    return validate_prices(
        _build_lakehouse_with_prices(spark, data_dir), trade_date, ticker, limit
    )


def merge_holdings_uploads(
    spark: SparkSession, data_dir: str, cutoff: datetime = UPLOAD_CUT_OFF
) -> DataFrame:
    """Store the holdings uploaded before ``cutoff``, then merge in the later uploads."""
    lake = Lakehouse.scratch(spark)
    raw_holdings = read_raw(spark, data_dir, "raw_holdings")
    store_holdings(lake, raw_holdings.filter(raw_holdings.uploaded_at < cutoff))
    return merge_uploads(
        lake, raw_holdings.filter(raw_holdings.uploaded_at >= cutoff)
    ).drop("previous_quantity")


def _count_catalog_rows_by_date(lake: Lakehouse, count_column: str) -> DataFrame:
    """Count price and holding rows per date partition, read through the catalog in a new session.

    The result is bounded by the number of dates, so it is safe to collect to the driver.
    """
    new_session = lake.spark.newSession()
    prices, holdings = (
        new_session.table(table.name).selectExpr(
            f"'{table.name.partition('.')[2]}' AS table_name",
            f"{table.partition_by} AS partition_date",
        )
        for table in (lake.prices, lake.holdings)
    )
    counts = prices.union(holdings).groupBy(*prices.columns).count()
    return lake.spark.createDataFrame(
        counts.withColumnRenamed("count", count_column).toArrow()
    )


def readjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute adjusted closes from closes, dividends and splits, alongside the feed's values."""
    return readjust(read_raw(spark, data_dir, "price_bars"))


def _with_origin(lake: Lakehouse, changes: DataFrame) -> DataFrame:
    prices = lake.prices.read().select(*PRICE_KEY, *PRICE_VALUE_COLUMNS)
    return prices.join(changes, PRICE_KEY, "left").fillna("kept", "origin")
