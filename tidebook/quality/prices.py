"""Anomaly checks for prices that pass validation.

Windows run over deduplicated prices, so each ticker's partition has at most one row per date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.conventions import PRICE_KEY
from tidebook.functions.numbers import is_finite_positive
from tidebook.functions.rules import all_failed_rules
from tidebook.functions.text import normalize_ticker
from tidebook.operators.series import date_window, cumulative_window
from tidebook.operators.skew import broadcast_if_small
from tidebook.silver.adjustments import close_with_actions
from tidebook.silver.prices import clean_prices, valid_bars


def find_conflicts(bars: DataFrame) -> DataFrame:
    """Return ticker-date keys with conflicting prices, and whether Silver kept the latest price.

    A cheap first pass finds the few conflicting keys, so only their bars are examined in detail.
    """
    validated_bars = valid_bars(bars).select(
        *PRICE_KEY, "adj_close", "landed_at", "bar_id"
    )
    conflict_flags = validated_bars.groupBy(*PRICE_KEY).agg(
        F.expr("min(adj_close) < max(adj_close) AS differs")
    )
    conflicting_keys = broadcast_if_small(
        conflict_flags.filter("differs").drop("differs")
    )
    conflicting_bars = validated_bars.join(
        conflicting_keys, PRICE_KEY, "left_semi"
    ).distinct()
    versions = conflicting_bars.groupBy(*PRICE_KEY, "adj_close").agg(
        F.expr("count(*) AS bars"),
        F.expr("max(struct(landed_at, bar_id)) AS last_landing"),
    )
    return (
        versions.groupBy(*PRICE_KEY)
        .agg(
            F.expr("sum(bars) AS bars"),
            F.expr("count(*) AS versions"),
            F.expr("min(adj_close) AS lowest_adj_close"),
            F.expr("max(adj_close) AS kept_adj_close"),
            F.expr("max_by(adj_close, last_landing) AS latest_adj_close"),
        )
        .selectExpr("*", "kept_adj_close = latest_adj_close AS kept_is_latest")
    )


def find_suspect_prices(prices: DataFrame) -> DataFrame:
    """Return one row per Silver price and failed plausibility ``rule``.

    A spike is more than twice, or less than half, both the previous and the next usable price.
    """
    over_clause = "OVER (PARTITION BY ticker ORDER BY trade_date)"
    rule_inputs = prices.withColumn(
        "usable", F.when(is_finite_positive("adj_close"), F.col("adj_close"))
    )
    rule_inputs = rule_inputs.selectExpr(
        *PRICE_KEY,
        "adj_close",
        "usable",
        "least(volume, adj_volume) AS least_volume",
        *(
            f"nanvl({name}, NULL) AS {name}"
            for name in ("open", "high", "low", "close")
        ),
        f"lag(usable) IGNORE NULLS {over_clause} AS before",
        f"lead(usable) IGNORE NULLS {over_clause} AS after",
    )
    rules = {
        "unusable_price": F.isnull("usable"),
        "odd_ticker": F.expr("ticker = ''")
        | (F.col("ticker") != normalize_ticker(F.col("ticker"))),
        "bad_range": F.expr(
            "high < greatest(low, open, close) OR low > least(open, close)"
        ),
        "negative_volume": F.expr("least_volume < 0"),
        "spike": F.expr(
            "(usable > 2 * before AND usable > 2 * after)"
            " OR (usable < before / 2 AND usable < after / 2)"
        ),
    }
    return rule_inputs.select(
        *PRICE_KEY, F.explode(all_failed_rules(rules)).alias("rule"), "adj_close"
    )


def find_adjustment_breaks(bars: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Find days where the adjusted return is inconsistent with the close, dividend and split."""
    prices = clean_prices(bars, "close", "div_cash", "split_factor")
    ticker_window = date_window(["ticker"])
    adjusted_ratio = F.col("adj_close") / F.lag("adj_close").over(ticker_window)
    implied_ratio = close_with_actions() / F.lag("close").over(ticker_window)
    return (
        prices.filter(is_finite_positive("adj_close") & is_finite_positive("close"))
        .select(
            *PRICE_KEY,
            F.lag("trade_date").over(ticker_window).alias("previous_date"),
            adjusted_ratio.alias("adjusted_ratio"),
            implied_ratio.alias("implied_ratio"),
        )
        .filter(F.abs(F.try_divide("adjusted_ratio", "implied_ratio") - 1) > tolerance)
    )


def find_stale_spans(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` unchanged usable prices, which understate risk."""
    ticker_window = date_window(["ticker"])
    return (
        prices.filter(is_finite_positive("adj_close"))
        .withColumns(
            {
                "moved": F.col("adj_close") != F.lag("adj_close").over(ticker_window),
                "is_last": F.lead("trade_date").over(ticker_window).isNull(),
            }
        )
        .withColumn("span", F.count_if("moved").over(cumulative_window(["ticker"])))
        .groupBy("ticker", "span")
        .agg(
            F.expr("min(trade_date) AS span_start"),
            F.expr("max(trade_date) AS span_end"),
            F.expr("int(count(*)) AS priced_days"),
            F.expr("max(adj_close) AS adj_close"),
            F.expr("int(count_if(volume = 0)) AS zero_volume_days"),
            F.expr("bool_or(is_last) AS is_ongoing"),
        )
        .filter(F.col("priced_days") >= min_days)
        .drop("span")
    )
