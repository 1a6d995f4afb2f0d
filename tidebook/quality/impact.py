"""Dry-run impact analysis of price corrections on portfolio values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.analytics.book import Book, find_snapshots_holding, filter_valid_holdings
from tidebook.analytics.market import Market, find_changed_prices
from tidebook.conventions import PRICE_KEY, SNAPSHOT_KEY
from tidebook.operators.calendar import collect_distinct_dates
from tidebook.operators.skew import broadcast_if_small, salted_join
from tidebook.session import run_concurrently, materialize
from tidebook.silver.corrections import latest_corrections, valid_corrections
from tidebook.sources.tables import build_partition_filter


def preview_corrections(
    prices: DataFrame, holdings: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the daily snapshot values that raw ``corrections`` would add, remove or change.

    Only corrected dates are read, and only snapshots holding a ticker whose price changed are
    valued, before and after the corrections. ``value_change`` is summed directly from the price
    deltas, so it stays accurate even when it is tiny relative to the portfolio value.
    """
    price_updates = latest_corrections(valid_corrections(corrections))
    price_updates = materialize(price_updates.select(*PRICE_KEY, "adj_close"))
    existing_prices = prices.filter(
        build_partition_filter("trade_date", collect_distinct_dates(price_updates))
    ).select(*price_updates.columns)
    market_before = Market(materialize(existing_prices))
    market_after = Market(
        market_before.closes.join(price_updates, PRICE_KEY, "left_anti").unionByName(
            price_updates
        )
    )
    price_changes = materialize(find_changed_prices(market_before, market_after))

    valid_holdings = materialize(filter_valid_holdings(holdings))
    affected_holdings = valid_holdings.join(
        broadcast_if_small(find_snapshots_holding(valid_holdings, price_changes)),
        SNAPSHOT_KEY,
        "left_semi",
    )
    valuation_key = [*SNAPSHOT_KEY, "trade_date"]

    def compute_values(market: Market, alias: str) -> DataFrame:
        return Book(market, affected_holdings).values.selectExpr(
            *valuation_key, f"portfolio_value AS {alias}"
        )

    value_before, value_after = run_concurrently(
        prices.sparkSession,
        lambda: compute_values(market_before, "value_before"),
        lambda: compute_values(market_after, "value_after"),
    )
    value_changes = (
        salted_join(valid_holdings, price_changes, ["ticker"], SNAPSHOT_KEY)
        .filter("trade_date >= as_of_date")
        .groupBy(*valuation_key)
        .agg(
            F.expr("int(count(*)) AS changed_holdings"),
            F.expr("sum(quantity * (price_after - price_before)) AS change"),
        )
    )
    return value_changes.join(
        value_before.join(value_after, valuation_key, "full"), valuation_key
    ).selectExpr(
        *valuation_key,
        """CASE WHEN value_before IS NULL THEN 'added'
                WHEN value_after IS NULL THEN 'removed'
                ELSE 'revalued' END AS effect""",
        *("changed_holdings", "value_before", "value_after"),
        "if(effect = 'revalued', change, NULL) AS value_change",
        "try_divide(value_change, value_before) AS relative_change",
    )
