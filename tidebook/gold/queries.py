"""Gold jobs, each run end to end from a directory of raw tables into a scratch lakehouse."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.analytics.book import Book
from tidebook.analytics.market import Market
from tidebook.conventions import BENCHMARK, TRIAL_RUN_TIME
from tidebook.gold import dimensions
from tidebook.gold.schema import StarSchema
from tidebook.operators.ranking import number_rows
from tidebook.session import run_concurrently, materialize
from tidebook.silver.holdings import clean_holdings, store_holdings
from tidebook.silver.prices import clean_closes, store_prices
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw

KPI_CHANGE_DATE = date(2024, 1, 10)
ARRIVAL_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)


def _load_raw_bars_and_holdings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "price_bars"), read_raw(
        spark, data_dir, "raw_holdings"
    )


def _build_book_and_dimensions(
    star: StarSchema, data_dir: str, benchmark: str = BENCHMARK
) -> Book:
    bars, raw_holdings = _load_raw_bars_and_holdings(star.spark, data_dir)
    market = Market(clean_closes(bars), benchmark)
    calendar, holdings = run_concurrently(
        star.spark,
        lambda: market.calendar,
        lambda: materialize(clean_holdings(raw_holdings)),
    )
    book, _ = run_concurrently(
        star.spark,
        lambda: Book(market, holdings),
        lambda: dimensions.rebuild_dimensions(
            star, market.closes, holdings, calendar.days
        ),
    )
    return book


def upsert_gold_dimensions(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARRIVAL_CUTOFF
) -> DataFrame:
    """Build the dimensions from rows that arrived before ``cutoff``, then append later members."""
    star = StarSchema.open(Lakehouse.scratch(spark))
    bars, holdings = _load_raw_bars_and_holdings(spark, data_dir)
    is_early_bar = bars.landed_at < cutoff
    is_early_holding = holdings.uploaded_at < cutoff
    counts = dimensions.rebuild_dimensions(
        star,
        clean_closes(bars.filter(is_early_bar)),
        clean_holdings(holdings.filter(is_early_holding)),
    )
    dimensions.extend_dimensions(
        star,
        clean_closes(bars.filter(~is_early_bar)),
        clean_holdings(holdings.filter(~is_early_holding)),
    )
    initial_counts = F.create_map(
        *(F.lit(item) for pair in counts.items() for item in pair)
    )
    is_new = F.col("member_id") > initial_counts[F.col("dimension")]
    return dimensions.list_members(star).withColumn("is_new", is_new)


def security_sectors(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Write and return the security dimension with each ticker's issuer, sector and industry."""
    tickers = Market.from_raw(spark, data_dir).closes.select("ticker").distinct()
    securities = number_rows(tickers, ["ticker"], "security_id")
    profiles = read_raw(spark, data_dir, "security_profiles")
    lake = Lakehouse.scratch(spark)
    return dimensions.write_security_details(
        lake, securities, profiles, benchmark
    ).read()
