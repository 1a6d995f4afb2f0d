"""Portfolio performance metrics: period returns, benchmark comparison and peer rankings.

``values`` is ``Book.values``, or any table with the same snapshot, date, value and return columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.conventions import EPSILON, SNAPSHOT_KEY, TRADING_DAYS_PER_YEAR
from tidebook.functions.numbers import relative_change
from tidebook.operators.ranking import with_rank_counts
from tidebook.operators.series import (
    cumulative_return,
    drawdown,
    explode_periods,
    with_benchmark,
)


def compare_to_benchmark(values: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join portfolio returns to the benchmark and compute daily and cumulative excess returns."""
    portfolio_cumulative = cumulative_return("portfolio_value", SNAPSHOT_KEY)
    benchmark_cumulative = cumulative_return("benchmark_close", SNAPSHOT_KEY)
    return with_benchmark(values, SNAPSHOT_KEY, benchmark).select(
        *SNAPSHOT_KEY,
        "trade_date",
        "daily_return",
        "benchmark_close",
        "benchmark_return",
        F.expr("daily_return - benchmark_return AS excess_return"),
        portfolio_cumulative.alias("cumulative_return"),
        benchmark_cumulative.alias("benchmark_cumulative"),
        (portfolio_cumulative - benchmark_cumulative).alias("cumulative_excess"),
    )


def compound_by_period(
    values: DataFrame, periods: tuple[str, ...] = ("month", "quarter", "year")
) -> DataFrame:
    """Compound daily returns per calendar period, assigning each return by its ``trade_date``."""
    return (
        explode_periods(values, periods)
        .groupBy(*SNAPSHOT_KEY, "period", "period_start")
        .agg(
            F.expr("int(count(daily_return)) AS return_days"),
            (F.product(1 + F.col("daily_return")) - 1).alias("period_return"),
            F.expr("max(trade_date) AS last_date"),
            F.expr("max_by(portfolio_value, trade_date) AS end_value"),
        )
    )


def compute_trailing_returns(values: DataFrame) -> DataFrame:
    """Compute daily 1W, 1M, 3M and YTD returns from the last value as of each lookback date."""

    def trailing_return(order_expr: str, offset: int) -> Column:
        window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.expr(order_expr))
        window = window.rangeBetween(Window.unboundedPreceding, -offset)
        return relative_change(
            "portfolio_value", F.max_by("portfolio_value", "trade_date").over(window)
        )

    # Use 32 slots per month so that one month before 31 March falls just after February's end.
    month_slot_expr = (
        "(year(trade_date) * 12 + month(trade_date)) * 32 + day(trade_date)"
    )
    return values.select(
        *SNAPSHOT_KEY,
        "trade_date",
        trailing_return("unix_date(trade_date)", 7).alias("return_1w"),
        trailing_return(month_slot_expr, 32).alias("return_1m"),
        trailing_return(month_slot_expr, 3 * 32).alias("return_3m"),
        trailing_return("year(trade_date)", 1).alias("return_ytd"),
    )


def build_scorecard(values: DataFrame) -> DataFrame:
    """Summarise each snapshot's history in one row. The Sharpe ratio uses a zero risk-free rate."""
    return (
        values.withColumn("drawdown", drawdown("portfolio_value", SNAPSHOT_KEY))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("min(trade_date) AS first_date"),
            F.expr("max(trade_date) AS last_date"),
            F.expr("int(count(*)) AS valued_days"),
            F.expr("max_by(portfolio_value, trade_date) AS last_value"),
            F.expr(
                "last_value / min_by(portfolio_value, trade_date) - 1 AS total_return"
            ),
            F.expr("min(drawdown) AS max_drawdown"),
            F.expr("max(daily_return) AS best_day"),
            F.expr("min(daily_return) AS worst_day"),
            F.expr(
                f"stddev_samp(daily_return) * sqrt({TRADING_DAYS_PER_YEAR}) AS vol_ann"
            ),
            F.expr(f"avg(daily_return) * {TRADING_DAYS_PER_YEAR} AS mean_ann"),
        )
        .selectExpr(
            "* EXCEPT (mean_ann)",
            f"if(vol_ann >= {EPSILON}, mean_ann / vol_ann, NULL) sharpe",
        )
    )


def peer_ranks(values: DataFrame, min_days: int = 15) -> DataFrame:
    """Compute each snapshot's exact rank and percentile among all snapshots by monthly return.

    Months with fewer than ``min_days`` returns are excluded. Returns are rounded to nine decimal
    places for ranking, so that portfolios which differ only in size tie.
    """
    monthly_returns = (
        compound_by_period(values, ("month",))
        .filter(F.col("return_days") >= min_days)
        .selectExpr("period_start AS month_start", *SNAPSHOT_KEY, "period_return")
        .withColumn("score", F.round("period_return", 9))
    )
    return with_rank_counts(
        monthly_returns, ["month_start"], "score", SNAPSHOT_KEY
    ).selectExpr(
        "month_start",
        *SNAPSHOT_KEY,
        "period_return",
        "peers",
        "higher + 1 AS peer_rank",
        "try_divide(lower, peers - 1) AS percentile",
    )
