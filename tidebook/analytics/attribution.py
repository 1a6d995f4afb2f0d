"""Portfolio return and volatility attribution by security and sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.book import Book
from tidebook.analytics.securities import sector_levels
from tidebook.conventions import (
    HOLDING_KEY,
    EPSILON,
    SNAPSHOT_KEY,
    TRADING_DAYS_PER_QUARTER,
    TRADING_DAYS_PER_YEAR,
    UNKNOWN,
)
from tidebook.operators.skew import broadcast_if_small
from tidebook.silver.securities import sector_periods, with_sector

_CONTRIBUTION_EXPR = (
    "(position_value - previous_position_value) / previous_portfolio_value"
)


def security_contributions(book: Book) -> DataFrame:
    """Compute each holding's daily weight and contribution to the portfolio return."""
    return book.positions(book.priced()).selectExpr(
        *SNAPSHOT_KEY,
        "trade_date",
        "ticker",
        "position_value",
        "position_value / portfolio_value AS weight",
        f"{_CONTRIBUTION_EXPR} AS contribution",
    )


def sector_positions(book: Book, profiles: DataFrame) -> DataFrame:
    """Return ``Book.positions`` aggregated to one basket per snapshot and sector."""
    sectors = with_sector(book.curves.select("ticker"), profiles).select(
        "ticker", "sector"
    )
    return book.positions(book.baskets(book.priced(sectors), "sector"))


def sector_weights(positions: DataFrame) -> DataFrame:
    """Compute each sector's value and percentage exposure from ``sector_positions`` output."""
    return positions.selectExpr(
        *SNAPSHOT_KEY,
        "trade_date",
        "sector",
        "members AS holding_count",
        "position_value AS sector_value",
        "100 * position_value / portfolio_value AS exposure_pct",
    )


def point_in_time_sector_weights(book: Book, profiles: DataFrame) -> DataFrame:
    """Compute ``sector_weights`` using each ticker's sector as of the trade date.

    Each ticker has few sector periods, so they are attached to its curve to avoid a per-day join.
    """
    periods = F.expr("sort_array(collect_list(struct(valid_from, sector))) AS periods")
    history = "filter(periods, period -> period.valid_from <= trade_date)"
    return sector_weights(
        book.positions(
            book.priced(sector_periods(profiles).groupBy("ticker").agg(periods))
        )
        .withColumn(
            "sector",
            F.expr(f"coalesce(try_element_at({history}, -1).sector, '{UNKNOWN}')"),
        )
        .groupBy(*SNAPSHOT_KEY, "trade_date", "sector")
        .agg(
            F.expr("int(count(*)) AS members"),
            F.expr("sum(position_value) AS position_value"),
            F.expr("max(portfolio_value) AS portfolio_value"),
        )
    )


def sector_returns(positions: DataFrame) -> DataFrame:
    """Compute each sector's returns and return contribution from ``sector_positions`` output."""
    return positions.selectExpr(
        *SNAPSHOT_KEY,
        "trade_date",
        "sector",
        "position_value / previous_position_value - 1 AS sector_return",
        f"{_CONTRIBUTION_EXPR} AS contribution",
        "position_value / first_position_value - 1 AS cumulative_return",
    )


def allocation_and_selection(book: Book, profiles: DataFrame) -> DataFrame:
    """Decompose monthly excess return into sector allocation and security selection effects.

    Allocation is the weight times the sector index's excess return over the benchmark. Selection
    is the weight times the holdings' excess return over that index. The index return falls back
    to the benchmark return when an index level is missing.
    """
    benchmark = book.calendar.with_day(book.market.benchmark).select(
        "day", "benchmark_close"
    )
    benchmark = F.broadcast(benchmark)
    levels = broadcast_if_small(sector_levels(book.market, profiles))
    previous_levels = levels.toDF("sector", "previous_day", "previous_level")
    return (
        sector_positions(book, profiles)
        .join(benchmark, "day")
        .join(benchmark.toDF("previous_day", "previous_close"), "previous_day")
        .join(levels, ["sector", "day"], "left")
        .join(previous_levels, ["sector", "previous_day"], "left")
        .selectExpr(
            *SNAPSHOT_KEY,
            "trunc(trade_date, 'month') AS month_start",
            "sector",
            "previous_position_value / previous_portfolio_value AS weight",
            "position_value / previous_position_value - 1 AS own_return",
            "benchmark_close / previous_close - 1 AS market_return",
            "coalesce(try_divide(index_level, previous_level) - 1, market_return) AS index_return",
        )
        .groupBy(*SNAPSHOT_KEY, "month_start", "sector")
        .agg(
            F.expr("int(count(*)) AS return_days"),
            F.expr("avg(weight) AS mean_weight"),
            F.expr("sum(weight * (index_return - market_return)) AS allocation"),
            F.expr("sum(weight * (own_return - index_return)) AS selection"),
        )
    )


def top_and_bottom_contributors(book: Book, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` largest gainers and losers over each snapshot's valuation period."""
    rank_window = Window.partitionBy(*SNAPSHOT_KEY, "side").orderBy(
        F.abs("gain").desc(), "ticker"
    )
    valuation_periods = book.histories.selectExpr(
        *SNAPSHOT_KEY,
        "parts",
        "days[0] AS from_day",
        "array_max(days) AS to_day",
        "totals[0] AS total",
    )
    return (
        book.quoted(valuation_periods)
        .selectExpr(
            *HOLDING_KEY,
            "quantity * (curve[to_day - first_day] - curve[from_day - first_day]) AS gain",
            "gain / total AS contribution",
            "if(gain > 0, 'best', 'worst') AS side",
        )
        .filter("gain != 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*SNAPSHOT_KEY, "side", "place", "ticker", "gain", "contribution")
    )


def volatility_contributions(
    book: Book, lookback: int = TRADING_DAYS_PER_QUARTER
) -> DataFrame:
    """Compute each holding's share of snapshot volatility over the last ``lookback`` daily returns.

    The share is the covariance of the holding's contribution with the portfolio return, divided by
    that return's variance. The shares sum to 1 and require no pairwise covariances of holdings.
    """
    return (
        book.positions(book.priced())
        .filter(f"days_after < {lookback} AND days_before + days_after >= {lookback}")
        .selectExpr(
            "*",
            f"{_CONTRIBUTION_EXPR} AS c",
            "portfolio_value / previous_portfolio_value - 1 AS r",
        )
        .groupBy(*HOLDING_KEY)
        .agg(
            F.expr("max(trade_date) AS trade_date"),
            F.expr("max_by(position_value / portfolio_value, trade_date) AS weight"),
            F.expr("regr_slope(c, r) AS slope"),
            F.expr(f"stddev_samp(r) * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility"),
        )
        .selectExpr(
            *HOLDING_KEY,
            "trade_date",
            "weight",
            f"if(volatility >= {EPSILON}, slope, NULL) AS risk_share",
            "risk_share * volatility AS vol_contribution",
        )
    )
