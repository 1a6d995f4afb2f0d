"""Portfolio-level risk metrics computed from daily values.

``values`` is ``Book.values``, or any table with the same snapshot, date, value and return columns.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.conventions import (
    EPSILON,
    SNAPSHOT_KEY,
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_QUARTER,
    TRADING_DAYS_PER_YEAR,
)
from tidebook.functions.numbers import array_sum
from tidebook.operators.series import (
    date_window,
    drawdown,
    cumulative_window,
    with_benchmark,
)

# Returns or drawdowns within this tolerance are treated as equal.
_TIE_TOLERANCE = 1e-12
# Expected breach rate for a 95% value at risk.
_TAIL_PROBABILITY = 0.05
# The 95% critical value of the chi-squared distribution with one degree of freedom.
_CHI_SQUARED_95 = 3.841459


def relative_risk(
    values: DataFrame, benchmark: DataFrame, min_days: int = TRADING_DAYS_PER_MONTH
) -> DataFrame:
    """Compute beta, alpha, correlation, tracking error and capture ratios.

    Only days with both a portfolio return and a benchmark return are included.
    """
    days_per_year = TRADING_DAYS_PER_YEAR
    return (
        with_benchmark(values, SNAPSHOT_KEY, benchmark)
        .selectExpr(*SNAPSHOT_KEY, "daily_return AS r", "benchmark_return AS b")
        .filter("r IS NOT NULL AND b IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("int(count(*)) AS paired_days"),
            F.expr("avg(r) AS mean_r"),
            F.expr("avg(b) AS mean_b"),
            F.expr("stddev_samp(r) AS spread_r"),
            F.expr("stddev_samp(b) AS spread_b"),
            F.expr("covar_samp(r, b) AS covariance"),
            F.expr(f"avg(r - b) * {days_per_year} AS excess_ann"),
            F.expr(f"stddev_samp(r - b) * sqrt({days_per_year}) AS tracking_error"),
            F.expr(
                "avg(r) FILTER (WHERE b > 0) / avg(b) FILTER (WHERE b > 0) AS up_capture"
            ),
            F.expr(
                "avg(r) FILTER (WHERE b < 0) / avg(b) FILTER (WHERE b < 0) AS down_capture"
            ),
        )
        .filter(F.col("paired_days") >= min_days)
        .selectExpr(
            *SNAPSHOT_KEY,
            "paired_days",
            f"if(spread_b >= {EPSILON}, covariance / pow(spread_b, 2), NULL) AS beta",
            f"{days_per_year} * (mean_r - beta * mean_b) AS alpha_ann",
            f"if(spread_r >= {EPSILON}, beta * spread_b / spread_r, NULL) AS correlation",
            "tracking_error",
            f"if(tracking_error >= {EPSILON}, excess_ann / tracking_error, NULL)"
            " AS information_ratio",
            "up_capture",
            "down_capture",
        )
    )


def find_drawdown_episodes(values: DataFrame) -> DataFrame:
    """Return each drawdown episode with its depth, duration and peak, trough and recovery dates."""
    window = date_window(SNAPSHOT_KEY)
    at_peak = F.col("drawdown") >= -EPSILON
    episode_key = [*SNAPSHOT_KEY, "peak_date"]
    return (
        values.withColumns(
            {
                "drawdown": drawdown("portfolio_value", SNAPSHOT_KEY),
                "next_date": F.lead("trade_date").over(window),
            }
        )
        .withColumn(
            "peak_date",
            F.max(F.when(at_peak, F.col("trade_date"))).over(
                cumulative_window(SNAPSHOT_KEY)
            ),
        )
        .filter(~at_peak)
        .withColumn("deepest", F.min("drawdown").over(Window.partitionBy(*episode_key)))
        .groupBy(*episode_key)
        .agg(
            F.expr(
                f"min(trade_date) FILTER (WHERE drawdown - deepest <= {_TIE_TOLERANCE}) AS trough_date"
            ),
            F.expr("max_by(next_date, trade_date) AS recovery_date"),
            F.expr("min(drawdown) AS depth"),
            F.expr("int(count(*)) AS underwater_days"),
        )
    )


def value_at_risk(
    values: DataFrame, lookback_days: int = TRADING_DAYS_PER_QUARTER
) -> DataFrame:
    """Compute 95% value at risk and expected shortfall from the prior ``lookback_days`` returns.

    The tail is the worst 5% of those returns, rounded up (e.g. 4 of 63).
    """
    window = date_window(SNAPSHOT_KEY)
    tail_size = math.ceil(lookback_days / 20)
    return (
        values.withColumns(
            {
                "sample": F.collect_list("daily_return").over(
                    window.rowsBetween(-lookback_days, -1)
                ),
                "previous_value": F.lag("portfolio_value").over(window),
            }
        )
        .filter(f"size(sample) = {lookback_days}")
        .withColumn("worst", F.expr(f"slice(sort_array(sample), 1, {tail_size})"))
        .withColumn("shortfall_95", -array_sum("worst") / tail_size)
        .selectExpr(
            *SNAPSHOT_KEY,
            "trade_date",
            "daily_return",
            "-array_max(worst) AS var_95",
            "shortfall_95",
            "var_95 * previous_value AS var_amount",
            f"-daily_return - var_95 > {_TIE_TOLERANCE} AS is_breach",
        )
    )


def backtest_var(forecasts: DataFrame) -> DataFrame:
    """Test each snapshot's ``value_at_risk`` breach rate against the expected rate.

    Uses Kupiec's (1995) proportion-of-failures test, which rejects too few breaches as well.
    """

    def log_likelihood(rate: str) -> str:
        breach_term = f"breaches * ln({rate})"
        non_breach_term = f"(tested_days - breaches) * ln(1 - {rate})"
        return f"(coalesce({breach_term}, 0) + coalesce({non_breach_term}, 0))"

    observed = log_likelihood("breach_rate")
    expected = log_likelihood(f"{_TAIL_PROBABILITY}D")
    return (
        forecasts.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("int(count(*)) AS tested_days"),
            F.expr("int(count_if(is_breach)) AS breaches"),
        )
        .withColumn("breach_rate", F.expr("breaches / tested_days"))
        .withColumn("likelihood_ratio", F.expr(f"2 * ({observed} - {expected})"))
        .withColumn("is_rejected", F.col("likelihood_ratio") > _CHI_SQUARED_95)
    )


def compute_ewma_volatility(values: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility, and each return as a multiple of the previous day's volatility.

    The recurrence ``v = decay * v + (1 - decay) * r^2`` becomes a running sum once the k-th term
    is divided by ``decay^k``. To avoid overflow on long histories, the sum restarts in blocks over
    which weights decay by a factor of 1e-100, each seeded with the previous block's final value.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = max(1, int(-100 / math.log10(decay)))
    window = date_window(SNAPSHOT_KEY)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    position_in_block = F.col("row") % block_size + 1
    cumulative_decay = F.pow(F.lit(decay), position_in_block)
    weight = F.when(F.col("row") == 0, 1.0).otherwise(1 - decay)
    scaled_term = weight * F.pow("daily_return", 2) / cumulative_decay
    block_end_variance = F.when(position_in_block == block_size, F.col("in_block"))
    prev_block_variance = F.coalesce(
        F.last(block_end_variance, ignorenulls=True).over(preceding_window), F.lit(0.0)
    )
    prev_volatility = F.lag("volatility").over(window)
    return (
        values.filter("daily_return IS NOT NULL")
        .withColumn("row", F.row_number().over(window) - 1)
        .withColumn("block", F.expr(f"row DIV {block_size}"))
        .withColumn(
            "in_block",
            cumulative_decay
            * F.sum(scaled_term).over(cumulative_window([*SNAPSHOT_KEY, "block"])),
        )
        .withColumn(
            "volatility",
            F.sqrt(F.col("in_block") + cumulative_decay * prev_block_variance),
        )
        .select(
            *SNAPSHOT_KEY,
            "trade_date",
            F.expr(f"volatility * sqrt({TRADING_DAYS_PER_YEAR}) AS ewma_vol_ann"),
            F.when(
                prev_volatility >= EPSILON, F.col("daily_return") / prev_volatility
            ).alias("shock"),
        )
    )
