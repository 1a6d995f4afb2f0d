"""Approximate aggregates using mergeable sketches, which reduce even skewed groups map-side."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.conventions import ALL

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_return_quantiles(returns: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of ``returns_by_sector`` per month, for each sector and the whole market.

    The relative rank error within each group is at most ``1 / accuracy``.
    """
    level_expr = f"stack(2, 'sector', sector, 'market', '{ALL}') AS (level, sector)"
    keys = ["level", "sector", "month_start"]
    return (
        returns.selectExpr(
            level_expr, "trunc(trade_date, 'month') AS month_start", "daily_return"
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("return_count"),
            F.percentile_approx(
                "daily_return", list(QUANTILES.values()), accuracy
            ).alias("q"),
        )
        .selectExpr(
            *keys,
            "return_count",
            *(f"q[{i}] {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_distinct_holders(holdings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the monthly and cumulative count of distinct portfolio names holding each ticker.

    The cumulative count merges the monthly HyperLogLog sketches. Each sketch has ``2^precision``
    registers, which gives a standard error under 1% at the default precision.
    """
    running_window = Window.partitionBy("ticker").orderBy("month_start")
    # Hash the names first: sketches ignore empty strings, but a blank name must still be counted.
    sketch = F.hll_sketch_agg(F.xxhash64("portfolio_name"), precision)
    return (
        holdings.groupBy("ticker", F.trunc("as_of_date", "month").alias("month_start"))
        .agg(F.count("*").alias("holdings"), sketch.alias("names"))
        .select(
            "ticker",
            "month_start",
            "holdings",
            F.hll_sketch_estimate("names").alias("holders"),
            F.hll_sketch_estimate(F.hll_union_agg("names").over(running_window)).alias(
                "holders_to_date"
            ),
        )
    )
