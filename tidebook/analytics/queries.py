"""Security and portfolio reports built from stored Silver tables or raw tables cleaned on read."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.analytics import (
    attribution,
    composition,
    continuous,
    correlation,
    exposure,
    performance,
    risk,
    securities,
    views,
)
from tidebook.analytics.book import Book
from tidebook.analytics.market import Market
from tidebook.conventions import BENCHMARK, HOLDING_KEY
from tidebook.silver.holdings import clean_holdings
from tidebook.silver.prices import clean_prices
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.raw import read_raw

# A lakehouse, or the path to a directory of raw tables.
Source = Lakehouse | str


def _load_prices(spark: SparkSession, source: Source, *value_cols: str) -> DataFrame:
    if isinstance(source, Lakehouse):
        return source.prices.read()
    return clean_prices(read_raw(spark, source, "price_bars"), *value_cols)


def _load_market(
    spark: SparkSession, source: Source, benchmark: str = BENCHMARK
) -> Market:
    if isinstance(source, Lakehouse):
        return Market(source.prices.read(), benchmark)
    return Market.from_raw(spark, source, benchmark)


def _load_holdings(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, Lakehouse):
        return source.holdings.read().select(*HOLDING_KEY, "quantity")
    return clean_holdings(read_raw(spark, source, "raw_holdings"))


def _load_book(
    spark: SparkSession, source: Source, carry: bool = False, benchmark: str = BENCHMARK
) -> Book:
    return Book(
        _load_market(spark, source, benchmark), _load_holdings(spark, source), carry
    )


def calendar_aligned_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Align each ticker's prices to the trading calendar, forward-filling missing dates."""
    return securities.forward_fill_prices(_load_market(spark, source))


def security_risk_daily(
    spark: SparkSession, source: Source, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute daily and cumulative return, rolling volatility, drawdown and beta per security."""
    return securities.security_risk(_load_market(spark, source, benchmark))


def period_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Resample daily prices into weekly and monthly bars per ticker."""
    return securities.resample_bars(_load_prices(spark, source))


def held_pair_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the return correlation of each pair of securities held in the same portfolio."""
    market = _load_market(spark, source)
    return correlation.pair_correlations(market, _load_holdings(spark, source))


def portfolio_value_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each portfolio's value and daily return on every fully priced day."""
    return _load_book(spark, source).values


def portfolio_value_carried(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each portfolio's daily value at forward-filled prices, and its stale portion."""
    return continuous.forward_filled_values(_load_book(spark, source, carry=True))


def benchmark_comparison(
    spark: SparkSession, source: Source, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each portfolio's daily and cumulative excess return over the benchmark."""
    book = _load_book(spark, source, benchmark=benchmark)
    return performance.compare_to_benchmark(book.values, book.market.benchmark)


def period_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each portfolio's monthly, quarterly and yearly returns."""
    return performance.compound_by_period(_load_book(spark, source).values)


def trailing_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute one-week, one-month, three-month and year-to-date returns per portfolio and day."""
    return performance.compute_trailing_returns(_load_book(spark, source).values)


def portfolio_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise return and risk metrics in one row per portfolio."""
    return performance.build_scorecard(_load_book(spark, source).values)


def monthly_peer_ranks(
    spark: SparkSession, source: Source, min_days: int = 15
) -> DataFrame:
    """Compute each portfolio's peer rank and percentile by monthly return."""
    return performance.peer_ranks(_load_book(spark, source).values, min_days)


def chained_portfolio_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Chain each portfolio's consecutive snapshots into one time-weighted return series."""
    return continuous.time_weighted_returns(_load_book(spark, source, carry=True))


def money_weighted_return(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each portfolio's money-weighted return from the cash flows between snapshots."""
    return continuous.money_weighted_returns(_load_book(spark, source, carry=True))


def benchmark_relative_risk(
    spark: SparkSession, source: Source, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each portfolio's risk metrics relative to the benchmark."""
    book = _load_book(spark, source, benchmark=benchmark)
    return risk.relative_risk(book.values, book.market.benchmark)


def drawdown_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find all drawdown episodes for each portfolio."""
    return risk.find_drawdown_episodes(_load_book(spark, source).values)


def historical_var(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each portfolio's daily 95% value at risk, expected shortfall and breach flag."""
    return risk.value_at_risk(_load_book(spark, source).values)


def var_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest value at risk, flagging portfolios with too many or too few breaches."""
    return risk.backtest_var(historical_var(spark, source))


def ewma_volatility(
    spark: SparkSession, source: Source, decay: float = 0.94
) -> DataFrame:
    """Compute each portfolio's exponentially weighted volatility."""
    return risk.compute_ewma_volatility(_load_book(spark, source).values, decay)


def contribution_to_return(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute daily portfolio returns by security and register a temp view of the same name."""
    views.register_contribution_view(_load_book(spark, source))
    return spark.table("contribution_to_return")


def top_contributors(spark: SparkSession, source: Source, top_n: int = 3) -> DataFrame:
    """Find each portfolio's top and bottom securities by contribution to return."""
    return attribution.top_and_bottom_contributors(_load_book(spark, source), top_n)


def risk_contribution(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each portfolio's latest 63-day volatility by holding."""
    return attribution.volatility_contributions(_load_book(spark, source))


def concentration_and_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each portfolio's concentration and price-driven weight drift."""
    return exposure.concentration(_load_book(spark, source))


def liquidity_days(spark: SparkSession, source: Source) -> DataFrame:
    """Express each current holding in days of trading volume."""
    prices = _load_prices(spark, source, "adj_volume")
    return exposure.liquidity(_load_holdings(spark, source), prices)


def worst_day_losses(
    spark: SparkSession, source: Source, benchmark: str = BENCHMARK
) -> DataFrame:
    """Stress test each portfolio against the benchmark's ten worst days."""
    return exposure.stress_test_losses(_load_book(spark, source, benchmark=benchmark))


def snapshot_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the positions each portfolio opened, closed, increased or reduced between snapshots."""
    return composition.diff_snapshots(_load_holdings(spark, source))


def portfolio_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each portfolio's turnover from purchases and sales between snapshots."""
    return continuous.turnover(_load_book(spark, source, carry=True))


def portfolio_overlap(
    spark: SparkSession, source: Source, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all portfolio pairs whose current holdings meet the overlap thresholds."""
    return composition.find_overlapping_pairs(
        _load_holdings(spark, source), min_shared, min_jaccard
    )


def portfolio_families(
    spark: SparkSession, source: Source, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Cluster portfolios by transitive overlap in holdings to identify distinct strategies."""
    return composition.cluster_by_overlap(
        _load_holdings(spark, source), min_shared, min_jaccard
    )
