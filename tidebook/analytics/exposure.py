"""Portfolio exposure metrics: concentration, liquidity, stress tests and book-wide rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.book import Book, get_latest_holdings, lead_over_snapshots
from tidebook.conventions import ALL, HOLDING_KEY, SNAPSHOT_KEY, TRADING_DAYS_PER_MONTH
from tidebook.functions.numbers import array_sum, is_finite_positive
from tidebook.operators.skew import salted_join
from tidebook.session import materialize
from tidebook.silver.securities import with_sector

_GROUP_KEY = ["level", "sector", "industry"]
_EXPLODE_DAYS_EXPR = "explode(sequence(start_day, end_day)) AS day"


def concentration(book: Book) -> DataFrame:
    """Compute top weights, Herfindahl index and drift from the initial weights per valuation day.

    Weights are collected per snapshot part, which is bounded in size. Each part emits only
    partial sums and its five largest weights.
    """
    weights_expr = """transform(days, (day, i) ->
        transform(held, h -> h.quantity * h.curve[day - h.first_day] / totals[i]))"""
    metrics_expr = """zip_with(days, weights, (day, ws) -> struct(
        day AS day,
        slice(sort_array(ws, false), 1, 5) AS top,
        aggregate(ws, 0D, (total, w) -> total + w * w) AS hhi,
        aggregate(zip_with(ws, weights[0], (w, w0) -> abs(w - w0)), 0D, (total, gap) -> total + gap)
            / 2 AS drift))"""
    metrics = (
        book.priced()
        .groupBy(*SNAPSHOT_KEY, "part")
        .agg(F.expr("collect_list(struct(quantity, first_day, curve)) AS held"))
        .transform(book.with_snapshot_columns, book.histories)
        .selectExpr(*SNAPSHOT_KEY, "days", f"{weights_expr} AS weights")
        .selectExpr(*SNAPSHOT_KEY, f"inline_outer({metrics_expr})")
        .transform(book.calendar.with_date)
    )
    if book.is_split:
        metrics = metrics.groupBy(*SNAPSHOT_KEY, "trade_date").agg(
            F.expr("slice(sort_array(flatten(collect_list(top)), false), 1, 5) AS top"),
            F.expr("sum(hhi) AS hhi"),
            F.expr("sum(drift) AS drift"),
        )
    return metrics.select(
        *SNAPSHOT_KEY,
        "trade_date",
        F.expr("top[0] AS top_weight"),
        array_sum("top").alias("top5_weight"),
        "hhi",
        F.expr("1 / hhi AS effective_holdings"),
        "drift",
    )


def liquidity(
    holdings: DataFrame, prices: DataFrame, lookback_days: int = TRADING_DAYS_PER_MONTH
) -> DataFrame:
    """Express each current holding, and the total held per ticker, in days of recent volume."""
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    mean_volumes = (
        prices.filter(is_finite_positive("adj_close"))
        .withColumn("age", F.row_number().over(latest_first))
        .filter(f"age <= {lookback_days} AND adj_volume >= 0")
        .groupBy("ticker")
        .agg(F.expr("avg(adj_volume) AS mean_volume"))
    )
    latest_holdings = materialize(get_latest_holdings(holdings))
    total_quantities = latest_holdings.groupBy("ticker").agg(
        F.expr("sum(quantity) AS crowd_quantity")
    )
    ticker_stats = total_quantities.join(mean_volumes, "ticker", "left")
    return salted_join(
        latest_holdings, ticker_stats, ["ticker"], ["portfolio_name"]
    ).selectExpr(
        *HOLDING_KEY,
        "quantity",
        "mean_volume",
        "try_divide(quantity, mean_volume) AS days_of_volume",
        "try_divide(crowd_quantity, mean_volume) AS crowd_days_of_volume",
    )


def stress_test_losses(book: Book, num_shocks: int = 10) -> DataFrame:
    """Estimate the loss on each snapshot's latest positions on the benchmark's worst days.

    The benchmark return is used as a proxy for a security with no return on such a day.
    """
    returns = book.market.returns
    worst_first = Window.partitionBy("ticker").orderBy("daily_return", "trade_date")
    shocks = materialize(
        returns.filter(F.col("ticker") == book.market.benchmark_ticker)
        .withColumn("shock_rank", F.row_number().over(worst_first))
        .filter(F.col("shock_rank") <= num_shocks)
        .selectExpr(
            "trade_date AS shock_date", "shock_rank", "daily_return AS benchmark_return"
        )
    )
    shock_returns = (
        returns.join(F.broadcast(shocks), F.expr("trade_date = shock_date"))
        .groupBy("ticker")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(shock_rank, daily_return))) reactions"
            )
        )
    )
    shock_list = shocks.selectExpr("collect_list(struct(*))").scalar()
    latest_days = book.histories.selectExpr(
        *SNAPSHOT_KEY, "parts", "array_max(days) AS day"
    )
    return (
        book.quoted(latest_days, shock_returns)
        .selectExpr(
            *SNAPSHOT_KEY,
            "reactions",
            "quantity * curve[day - first_day] AS position_value",
        )
        .withColumn("shocks", shock_list)
        .selectExpr("*", "inline(shocks)")
        .withColumn("reaction", F.expr("reactions[shock_rank]"))
        .groupBy(*SNAPSHOT_KEY, *shocks.columns)
        .agg(
            F.expr(
                "sum(position_value * coalesce(reaction, benchmark_return)) AS profit"
            ),
            F.expr("profit / sum(position_value) AS profit_share"),
            F.expr("int(count_if(reaction IS NULL)) AS proxied_holdings"),
        )
    )


def rollup_exposure(book: Book, profiles: DataFrame) -> DataFrame:
    """Roll up daily exposure across all portfolios by ticker, industry, sector and grand total.

    Requires a book with forward-filled prices and uses each portfolio's latest snapshot as of each
    day. A portfolio belongs to a group for one date range per snapshot, so ranges are counted
    before being exploded. This gives exact distinct counts without a row per holding per day.
    """
    book.require_carry()
    last_day = book.calendar.last_day
    effective_ranges = book.snapshots.select(
        *SNAPSHOT_KEY,
        "parts",
        "start_day",
        (lead_over_snapshots("start_day", last_day + 1) - 1).alias("end_day"),
    )
    sector_lookup = with_sector(book.curves.select("ticker"), profiles).drop(
        "issuer_name"
    )
    ticker_metadata = sector_lookup.join(
        book.curves.select("ticker", "first_day"), "ticker"
    )
    holdings = materialize(
        salted_join(
            book.held(effective_ranges), ticker_metadata, ["ticker"], SNAPSHOT_KEY
        )
        .withColumn("start_day", F.greatest("start_day", "first_day"))
        .filter("start_day <= end_day")
        .select(*HOLDING_KEY, "sector", "industry", "quantity", "start_day", "end_day")
    )
    ticker_exposure = materialize(_ticker_exposure(book, holdings, sector_lookup))
    daily_ticker_exposure = ticker_exposure.selectExpr(
        "* EXCEPT (days)", "inline(days)"
    )
    group_exposure = materialize(
        _explode_rollup_levels(daily_ticker_exposure)
        .groupBy("day", *_GROUP_KEY)
        .agg(F.expr("sum(market_value) AS market_value"))
        .join(_count_portfolios_per_group(book, holdings), ["day", *_GROUP_KEY])
        .withColumn("ticker", F.lit(ALL))
    )
    totals = group_exposure.filter("level = 'total'").selectExpr(
        "day", "market_value AS total"
    )
    return (
        group_exposure.unionByName(
            daily_ticker_exposure.withColumn("level", F.lit("ticker"))
        )
        .join(F.broadcast(book.calendar.with_date(totals)), "day")
        .selectExpr(
            "trade_date",
            *_GROUP_KEY,
            "ticker",
            "market_value",
            "portfolios",
            "100 * market_value / total AS exposure_pct",
        )
    )


def _ticker_exposure(
    book: Book, holdings: DataFrame, sector_lookup: DataFrame
) -> DataFrame:
    """Return each held ticker with a ``days`` array of market values and portfolio counts."""
    day_struct_expr = "struct(d.day, d.quantity * curve[d.day - first_day] AS market_value, d.portfolios)"
    return (
        holdings.groupBy("ticker", "start_day", "end_day")
        .agg(F.expr("sum(quantity) AS quantity"), F.expr("count(*) AS portfolios"))
        .repartition(book.tasks, "ticker")
        .selectExpr("*", _EXPLODE_DAYS_EXPR)
        .groupBy("ticker", "day")
        .agg(
            F.expr("sum(quantity) AS quantity"), F.expr("sum(portfolios) AS portfolios")
        )
        .groupBy("ticker")
        .agg(F.expr("collect_list(struct(day, quantity, portfolios)) AS days"))
        .join(book.curves.join(sector_lookup, "ticker"), "ticker")
        .selectExpr(
            "sector",
            "industry",
            "ticker",
            f"transform(days, d -> {day_struct_expr}) AS days",
        )
    )


def _count_portfolios_per_group(book: Book, holdings: DataFrame) -> DataFrame:
    """Count distinct portfolios with holdings per day, by industry, by sector and in total."""
    return (
        _explode_rollup_levels(holdings)
        .groupBy(*SNAPSHOT_KEY, *_GROUP_KEY, "end_day")
        .agg(F.expr("min(start_day) AS start_day"))
        .groupBy(*_GROUP_KEY, "start_day", "end_day")
        .count()
        .repartition(book.tasks, *_GROUP_KEY, "start_day")
        .selectExpr(*_GROUP_KEY, "count", _EXPLODE_DAYS_EXPR)
        .groupBy("day", *_GROUP_KEY)
        .agg(F.expr("sum(count) AS portfolios"))
    )


def _explode_rollup_levels(df: DataFrame) -> DataFrame:
    """Expand each row into one row per rollup level: industry, sector and total."""
    stack_expr = f"""stack(3,
        'industry', sector, industry,
        'sector', sector, '{ALL}',
        'total', '{ALL}', '{ALL}') AS (level, sector, industry)"""
    return df.selectExpr("* EXCEPT (sector, industry)", stack_expr)
