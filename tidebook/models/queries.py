"""Approximate queries and models that read a directory of raw tables and clean them on the fly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics.book import Book
from tidebook.analytics.market import Market
from tidebook.analytics.securities import (
    returns_by_sector,
    sector_levels,
    security_risk,
)
from tidebook.models import clusters, comovement, sketches, style, volatility
from tidebook.session import create_scratch_folder
from tidebook.silver.holdings import clean_holdings
from tidebook.silver.prices import clean_prices
from tidebook.sources.raw import read_raw

TRAINING_CUT_OFF = date(2024, 3, 1)


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "security_profiles")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns by month, per sector and overall."""
    returns = returns_by_sector(
        Market.from_raw(spark, data_dir), _read_profiles(spark, data_dir)
    )
    return sketches.estimate_return_quantiles(returns)


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct portfolios have held each ticker, to spot crowded securities."""
    return sketches.estimate_distinct_holders(
        clean_holdings(read_raw(spark, data_dir, "raw_holdings"))
    )


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's five approximate nearest neighbours by daily return correlation."""
    return comovement.find_correlated_peers(Market.from_raw(spark, data_dir))


def return_factors(
    spark: SparkSession, data_dir: str, series_path: str | None = None
) -> DataFrame:
    """Return each security's loadings on the top three common return factors.

    Also writes the daily factor series to ``series_path``, which must not already exist, or to a
    scratch directory by default.
    """
    loadings, series = comovement.extract_common_factors(
        Market.from_raw(spark, data_dir)
    )
    path = series_path or f"{create_scratch_folder(spark)}/factor_series"
    series.coalesce(1).write.parquet(path)
    return loadings


def sector_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each security's sector from its returns and report it alongside the known sector."""
    return comovement.infer_sectors(
        Market.from_raw(spark, data_dir), _read_profiles(spark, data_dir)
    )


def security_risk_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster securities by volatility, beta and drawdown."""
    return clusters.cluster_by_risk(
        security_risk(Market.from_raw(spark, data_dir)), num_clusters
    )


def portfolio_style_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sector index weights that best replicate each portfolio's returns."""
    book = Book.from_raw(spark, data_dir)
    return style.fit_style_weights(
        book, sector_levels(book.market, _read_profiles(spark, data_dir))
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Return each security's forecast and realised volatility over its next 21 trading days."""
    return volatility.forecast(security_risk(Market.from_raw(spark, data_dir)), cut_off)
