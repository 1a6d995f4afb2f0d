"""Spot checks for the Silver prices table."""

from datetime import date

from pyspark.sql import DataFrame

from tidebook.conventions import BENCHMARK
from tidebook.operators.ranking import number_rows
from tidebook.sources.lakehouse import Lakehouse

_REPORT_COLUMNS = [
    "check_name",
    "bigint(row_no) AS row_no",
    "ticker",
    "trade_date",
    "adj_close",
    "min_dt",
    "max_dt",
    "total_rows",
]


def get_price_coverage(prices: DataFrame) -> DataFrame:
    """Return the earliest and latest trade dates and the total row count."""
    return prices.selectExpr(
        "min(trade_date) AS min_dt",
        "max(trade_date) AS max_dt",
        "count(*) AS total_rows",
    )


def get_prices_for_date(prices: DataFrame, trade_date: date) -> DataFrame:
    """Return all prices for a trade date, numbered in ticker order."""
    prices_on_date = prices.filter(prices.trade_date == trade_date).select(
        "ticker", "trade_date", "adj_close"
    )
    return number_rows(prices_on_date, ["ticker"], "row_no")


def get_latest_prices(
    prices: DataFrame, ticker: str = BENCHMARK, limit: int = 5
) -> DataFrame:
    """Return a ticker's latest ``limit`` prices, numbered from newest to oldest."""
    return (
        prices.filter(prices.ticker == ticker)
        .select("ticker", "trade_date", "adj_close")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) row_no",
        )
        .filter(f"row_no <= {limit}")
    )


def validate_prices(
    lake: Lakehouse, trade_date: date, ticker: str = BENCHMARK, limit: int = 5
) -> DataFrame:
    """Register the Silver tables and union the three spot checks, labeled by ``check_name``."""
    lake.register_silver()
    prices = lake.spark.table(lake.prices.name)
    coverage_check = get_price_coverage(prices).selectExpr(
        "*", "'coverage' AS check_name", "1 AS row_no"
    )
    date_check = get_prices_for_date(prices, trade_date).selectExpr(
        "*", "'one_day' AS check_name"
    )
    latest_check = get_latest_prices(prices, ticker, limit).selectExpr(
        "*", "'benchmark_latest' check_name"
    )
    price_checks = date_check.unionByName(latest_check)
    return coverage_check.unionByName(
        price_checks, allowMissingColumns=True
    ).selectExpr(*_REPORT_COLUMNS)
