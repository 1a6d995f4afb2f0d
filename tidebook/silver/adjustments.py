"""Recompute adjusted closes from unadjusted closes, dividends and splits.

The feed adjusts each bar for the corporate actions known at fetch time, so history loaded before
a split or dividend is inconsistent with the prices after it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.conventions import PRICE_KEY
from tidebook.functions.numbers import relative_change, is_finite_positive
from tidebook.silver.prices import clean_prices


def close_with_actions() -> Column:
    """Return the closing value of one share held the previous day, including dividend and split."""
    dividend = F.when(is_finite_positive("div_cash"), F.col("div_cash")).otherwise(0.0)
    split = F.when(is_finite_positive("split_factor"), F.col("split_factor")).otherwise(
        1.0
    )
    return (F.col("close") + dividend) * split


def readjust(bars: DataFrame) -> DataFrame:
    """Back-adjust each deduplicated bar's close for its ticker's later dividends and splits.

    ``deviation`` is the relative difference between the feed's adjusted close and the recomputed
    one. Bars without a finite, positive close are ignored, along with their dividends and splits.
    """
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    later_dates_window = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_factor = F.product(close_with_actions() / F.col("close")).over(
        later_dates_window
    )
    return (
        clean_prices(bars, "close", "div_cash", "split_factor")
        .filter(is_finite_positive("close"))
        .withColumn(
            "adjustment_factor",
            F.try_divide(F.lit(1), F.coalesce(cumulative_factor, F.lit(1))),
        )
        .select(*PRICE_KEY, "close", "adj_close", "adjustment_factor")
        .withColumn("rebuilt_adj_close", F.expr("close * adjustment_factor"))
        .withColumn(
            "deviation",
            F.when(
                is_finite_positive("adj_close"),
                relative_change("adj_close", "rebuilt_adj_close"),
            ),
        )
    )
