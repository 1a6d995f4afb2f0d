"""Security-level and sector-level metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.market import Market
from tidebook.functions.numbers import relative_change, is_finite_positive
from tidebook.operators.ranking import exact_median
from tidebook.operators.series import (
    date_window,
    explode_periods,
    cumulative_window,
    with_kpis,
)
from tidebook.session import materialize
from tidebook.silver.securities import with_sector

SECTOR_DAY_KEY = ["sector", "trade_date"]


def forward_fill_prices(market: Market) -> DataFrame:
    """Forward-fill each ticker's prices over every trading date from its first valid price."""
    calendar = market.calendar
    next_day = F.lead("day", 1, calendar.last_day + 1).over(date_window(["ticker"]))
    return (
        calendar.with_day(market.usable)
        .withColumn("next_day", next_day)
        .selectExpr(
            "ticker",
            "adj_close",
            "trade_date AS price_date",
            "posexplode(sequence(day, next_day - 1)) AS (age_days, day)",
        )
        .transform(calendar.with_date)
        .selectExpr(
            "ticker",
            "trade_date",
            "adj_close",
            "price_date",
            "age_days > 0 is_filled",
            "age_days",
        )
    )


def security_risk(market: Market) -> DataFrame:
    """Compute each security's return, volatility, drawdown and beta on days with a valid price."""
    return with_kpis(market.usable, ["ticker"], "adj_close", market.benchmark)


def resample_bars(
    prices: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample Silver prices to one bar per ticker and period.

    Null, NaN and negative volumes are skipped.
    """
    ohlc_cols = {
        name: F.expr(f"nanvl({name}, NULL)")
        for name in ("open", "high", "low", "close")
    }
    daily_bars = (
        prices.filter(is_finite_positive("adj_close"))
        .withColumns(ohlc_cols)
        .repartition("ticker")
    )
    period_window = Window.partitionBy("ticker", "period").orderBy("period_start")
    return (
        explode_periods(daily_bars, periods)
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.expr("int(count(*)) AS priced_days"),
            F.expr("min_by(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr(
                "max_by(close, trade_date) FILTER (WHERE close IS NOT NULL) AS close"
            ),
            F.expr("max_by(adj_close, trade_date) AS adj_close"),
            F.expr("sum(volume) FILTER (WHERE volume >= 0) AS volume"),
        )
        .withColumn(
            "period_return",
            relative_change("adj_close", F.lag("adj_close").over(period_window)),
        )
    )


def returns_by_sector(market: Market, profiles: DataFrame) -> DataFrame:
    """Label each daily return with its security's current sector."""
    return with_sector(market.returns, profiles).select(*SECTOR_DAY_KEY, "daily_return")


def sector_index(returns: DataFrame) -> DataFrame:
    """Build an equal-weighted daily index per sector (base 100) with advance/decline counts."""
    cumulative_growth = F.product(1 + F.col("mean_return")).over(
        cumulative_window(["sector"])
    )
    return (
        returns.groupBy(*SECTOR_DAY_KEY)
        .agg(
            F.expr("count(*) AS members"),
            F.expr("count_if(daily_return > 0) AS advancers"),
            F.expr("count_if(daily_return < 0) AS decliners"),
            F.expr("avg(daily_return) AS mean_return"),
        )
        .withColumn("index_level", 100 * cumulative_growth)
    )


def sector_levels(market: Market, profiles: DataFrame) -> DataFrame:
    """Return each sector's ``index_level`` by trading ``day``."""
    index = sector_index(returns_by_sector(market, profiles))
    return market.calendar.with_day(index).select("sector", "day", "index_level")


def sector_index_with_medians(market: Market, profiles: DataFrame) -> DataFrame:
    """Build the sector index and add the exact median return per sector and day."""
    returns = materialize(returns_by_sector(market, profiles))
    index = sector_index(returns)
    medians = exact_median(returns, SECTOR_DAY_KEY, "daily_return", "median_return")
    return index.join(medians, SECTOR_DAY_KEY).selectExpr(
        "* EXCEPT (index_level)", "index_level"
    )
