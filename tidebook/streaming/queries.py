"""Queries that replay a raw table in batches through each streaming job in a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.silver.holdings import clean_holdings
from tidebook.silver.prices import store_prices
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw
from tidebook.streaming.feed import LandingMonitor, ResponseBars
from tidebook.streaming.figures import PortfolioValues, SecurityDrawdowns
from tidebook.streaming.runner import StreamingJob, replay
from tidebook.streaming.silver import CurrentHoldings, PriceCorrections, SilverPrices


def _run_replay(job: StreamingJob, data_dir: str) -> DataFrame:
    job.start(replay(job.spark, data_dir, job.source)).awaitTermination()
    return job.result()


def stream_response_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all feed responses and return the Bronze bar log."""
    return _run_replay(ResponseBars(Lakehouse.scratch(spark)), data_dir)


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and return hourly counts of landed, invalid and late bars."""
    return _run_replay(LandingMonitor(Lakehouse.scratch(spark)), data_dir)


def stream_silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and return the Silver prices."""
    return _run_replay(SilverPrices(Lakehouse.scratch(spark)), data_dir)


def stream_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all corrections against Silver prices and return the audit table."""
    lake = Lakehouse.scratch(spark)
    store_prices(lake, read_raw(spark, data_dir, "price_bars"))
    return _run_replay(PriceCorrections(lake), data_dir)


def stream_current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads and return each portfolio's latest holdings."""
    return _run_replay(CurrentHoldings(Lakehouse.scratch(spark)), data_dir)


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and return the published portfolio values."""
    holdings = clean_holdings(read_raw(spark, data_dir, "raw_holdings"))
    return _run_replay(PortfolioValues(Lakehouse.scratch(spark), holdings), data_dir)


def stream_security_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and return each security's peak and maximum drawdown."""
    return _run_replay(SecurityDrawdowns(Lakehouse.scratch(spark)), data_dir)
