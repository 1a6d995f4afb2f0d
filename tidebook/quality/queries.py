"""Data quality reports for a folder of raw tables. Logs are written to a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics.market import Market
from tidebook.quality import impact, prices
from tidebook.silver.holdings import clean_holdings, get_invalid_lines
from tidebook.silver.prices import clean_closes, clean_prices, invalid_bars
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw


def _read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "price_bars")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "raw_holdings")


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the bars that fail Silver validation."""
    return Lakehouse.scratch(spark).log(
        "rejected_bars", invalid_bars(_read_bars(spark, data_dir))
    )


def rejected_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the uploaded lines that fail Silver validation."""
    return Lakehouse.scratch(spark).log(
        "rejected_holdings", get_invalid_lines(_read_lines(spark, data_dir))
    )


def conflicting_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticker-date keys that were ingested with more than one price."""
    return prices.find_conflicts(_read_bars(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver prices that are valid but implausible."""
    return prices.find_suspect_prices(clean_prices(_read_bars(spark, data_dir)))


def adjustment_breaks(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Return days where the adjusted close implies a spurious gain or loss."""
    return prices.find_adjustment_breaks(_read_bars(spark, data_dir), tolerance)


def stale_price_spans(
    spark: SparkSession, data_dir: str, min_days: int = 5
) -> DataFrame:
    """Return date ranges in which a ticker's price is unchanged."""
    return prices.find_stale_spans(
        clean_prices(_read_bars(spark, data_dir), "volume"), min_days
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which portfolio values the pending price corrections would change, and by how much."""
    closes = clean_closes(_read_bars(spark, data_dir))
    holdings = clean_holdings(_read_lines(spark, data_dir))
    return impact.preview_corrections(
        closes, holdings, read_raw(spark, data_dir, "price_corrections")
    )
