"""Metrics that require forward-filled prices, from a ``Book`` built with ``carry=True``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.book import Book, lead_over_snapshots
from tidebook.conventions import SNAPSHOT_KEY
from tidebook.functions.numbers import array_sum, bisect
from tidebook.operators.series import daily_return, cumulative_window

# Bisection bounds for the money-weighted return: -99% to +1000%.
MIN_RATE = -0.99
MAX_RATE = 10.0


def _portfolio_values_in_range(
    book: Book,
    priced_holdings: DataFrame,
    start_expr: str,
    end_expr: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each snapshot's ``portfolio_value`` on the fully priced days in a range.

    ``start_expr`` and ``end_expr`` are SQL expressions for the first and last day numbers.
    ``extra_aggs`` are additional aggregates over each day's holdings and can reference ``price``.
    """
    return (
        priced_holdings.withColumn(
            "from_day", F.expr(f"greatest({start_expr}, first_day)")
        )
        .filter(f"from_day <= {end_expr}")
        .selectExpr("*", f"explode(sequence(from_day, {end_expr})) AS day")
        .withColumn("price", F.expr("curve[day - first_day]"))
        .groupBy(*SNAPSHOT_KEY, "day")
        .agg(
            F.expr("sum(quantity * price) AS portfolio_value"),
            F.expr("count(*) = max(holding_count) AS is_complete"),
            *extra_aggs,
        )
        .filter("is_complete")
        .transform(book.calendar.with_date)
    )


def forward_filled_values(book: Book) -> DataFrame:
    """Compute each snapshot's value on every trading day and the share based on stale prices."""
    book.require_carry()
    is_stale = "NOT is_quoted[day - first_day]"
    daily_values = _portfolio_values_in_range(
        book,
        book.priced().join(book.start_days, "as_of_date"),
        "start_day",
        str(book.calendar.last_day),
        F.expr(f"int(count_if({is_stale})) AS stale_holdings"),
        F.expr(f"sum(if({is_stale}, quantity * price, 0)) AS stale_value"),
    )
    return daily_values.select(
        *SNAPSHOT_KEY,
        "trade_date",
        "portfolio_value",
        daily_return("portfolio_value", SNAPSHOT_KEY).alias("daily_return"),
        "stale_holdings",
        F.expr("try_divide(stale_value, portfolio_value) AS stale_share"),
    )


def time_weighted_returns(book: Book) -> DataFrame:
    """Chain-link each portfolio's returns across snapshots, excluding the effect of cash flows.

    A snapshot is effective from the day after its as-of date through the next snapshot's as-of
    date. Each return compares the value of the same quantities on two consecutive trading days.
    """
    book.require_carry()
    effective_periods = book.snapshots.select(
        *SNAPSHOT_KEY,
        "parts",
        "base_day",
        lead_over_snapshots("base_day", book.calendar.last_day).alias("end_day"),
    )
    priced_holdings = book.with_snapshot_columns(book.priced(), effective_periods)
    growth_factor = F.product(1 + F.col("daily_return")).over(
        cumulative_window(["portfolio_name"])
    )
    return (
        _portfolio_values_in_range(book, priced_holdings, "base_day", "end_day")
        .withColumn("daily_return", daily_return("portfolio_value", SNAPSHOT_KEY))
        .filter("daily_return IS NOT NULL")
        .select(
            "portfolio_name",
            "trade_date",
            "as_of_date",
            "portfolio_value",
            "daily_return",
        )
        .withColumn("cumulative_return", growth_factor - 1)
    )


def turnover(book: Book) -> DataFrame:
    """Compute the value bought and sold between each portfolio's consecutive snapshots.

    Both snapshots are valued at the later date's prices. ``turnover`` is the lesser of purchases
    and sales divided by the earlier snapshot's value, which excludes pure deposits and withdrawals.
    Tickers with no price by that date add no value and are counted in ``unpriced_tickers``.
    """
    book.require_carry()
    snapshot_window = Window.partitionBy("portfolio_name").orderBy("as_of_date")
    adjacent_dates = book.snapshots.select(
        *SNAPSHOT_KEY,
        "parts",
        "base_day",
        F.lag("as_of_date").over(snapshot_window).alias("earlier"),
        F.lead("as_of_date").over(snapshot_window).alias("later"),
        F.lead("base_day").over(snapshot_window).alias("later_day"),
    )
    # Emit each holding twice: as the new value in this rebalance and the old value in the next.
    stack_expr = """stack(2,
        earlier, as_of_date, 0D, quantity * get(curve, base_day - first_day),
        as_of_date, later, quantity * get(curve, later_day - first_day), 0D)
        AS (previous_as_of_date, as_of_date, old_value, new_value)"""
    rebalance_key = [*SNAPSHOT_KEY, "previous_as_of_date"]
    return (
        book.quoted(adjacent_dates, how="left")
        .selectExpr("portfolio_name", "ticker", stack_expr)
        .dropna(subset=rebalance_key)
        .groupBy(*rebalance_key, "ticker")
        .agg(
            F.expr("sum(old_value) AS old_value"),
            F.expr("sum(new_value - old_value) AS traded"),
        )
        .groupBy(*rebalance_key)
        .agg(
            F.expr("coalesce(sum(old_value), 0) AS previous_value"),
            F.expr("sum(greatest(traded, 0)) AS bought_value"),
            F.expr("sum(greatest(-traded, 0)) AS sold_value"),
            F.expr(
                "try_divide(least(bought_value, sold_value), previous_value) AS turnover"
            ),
            F.expr("int(count_if(traded IS NULL)) AS unpriced_tickers"),
        )
    )


def _compute_cash_flows(book: Book) -> DataFrame:
    """Compute the opening net inflow of each snapshot that starts before the last trading day."""
    last_day = book.calendar.last_day
    periods = book.snapshots.filter(f"start_day < {last_day}").select(
        *SNAPSHOT_KEY,
        "parts",
        "start_day",
        lead_over_snapshots("start_day", last_day).alias("end_day"),
    )
    period_values = (
        book.quoted(periods)
        .filter("first_day <= start_day")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("count(*) = max(holding_count) AS is_complete"),
            F.expr("sum(quantity * curve[start_day - first_day]) AS start_value"),
            F.expr("sum(quantity * curve[end_day - first_day]) AS closing_value"),
        )
    )
    snapshot_window = Window.partitionBy("portfolio_name").orderBy("as_of_date")
    previous_closing_value = F.lag("closing_value", 1, 0.0).over(snapshot_window)
    return (
        periods.join(period_values, SNAPSHOT_KEY, "left")
        .join(book.calendar.days.toDF("start_day", "trade_date"), "start_day")
        .withColumn("amount", F.col("start_value") - previous_closing_value)
    )


def money_weighted_returns(book: Book) -> DataFrame:
    """Compute each portfolio's internal rate of return (IRR) over its full holding period.

    A cash flow is the value of a new snapshot minus that of the one it replaces. Portfolios with
    a snapshot that cannot be priced at its start are excluded. A portfolio has at most one cash
    flow per date, so its flows can be collected and solved within a single row.
    """
    book.require_carry()
    last_date = F.lit(max(book.calendar.dates, default=None)).cast("date")
    portfolio_flows = (
        _compute_cash_flows(book)
        .withColumn("days_invested", F.datediff(last_date, "trade_date"))
        .groupBy("portfolio_name")
        .agg(
            F.expr("min(trade_date) AS start_date"),
            F.expr("sum(amount) AS net_paid_in"),
            F.expr("max_by(closing_value, as_of_date) AS end_value"),
            F.expr("bool_and(is_complete IS TRUE) AS is_priced"),
            F.expr("max(days_invested) AS span"),
            F.expr("collect_list(struct(amount, days_invested)) AS flows"),
        )
        .filter("is_priced")
    )

    def residual(rate: Column) -> Column:
        def future_value(flow: Column) -> Column:
            return flow["amount"] * F.pow(
                1 + rate, flow["days_invested"] / F.col("span")
            )

        return array_sum(F.transform("flows", future_value)) - F.col("end_value")

    rate = bisect(residual, MIN_RATE, MAX_RATE).alias("period_rate")
    return portfolio_flows.select(
        "portfolio_name", "start_date", "net_paid_in", "end_value", rate
    )
