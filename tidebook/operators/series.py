"""Return and risk metrics for daily time series of portfolio or security values.

A series has one row per ``trade_date``, so window partition size is bounded by the calendar. All
metrics share the same partitioning and ordering, so they need only one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.conventions import (
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_QUARTER,
    TRADING_DAYS_PER_YEAR,
)
from tidebook.functions.numbers import relative_change

# Second moments tracked per window, where r is the series return and b is the benchmark return.
_MOMENTS = ("rr", "rb", "bb")


def date_window(keys: list[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``trade_date``."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def cumulative_window(keys: list[str]) -> WindowSpec:
    """Return an expanding window from the first row of each series through the current row."""
    return date_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_return(value_col: str, keys: list[str]) -> Column:
    """Compute the return since the previous row, regardless of date gaps; null on the first row."""
    return relative_change(value_col, F.lag(value_col).over(date_window(keys)))


def cumulative_return(value_col: str, keys: list[str]) -> Column:
    """Compute the return since the first row of the series."""
    return relative_change(value_col, F.first(value_col).over(cumulative_window(keys)))


def drawdown(value_col: str, keys: list[str]) -> Column:
    """Compute the relative decline from the running maximum. The result is never positive."""
    return relative_change(value_col, F.max(value_col).over(cumulative_window(keys)))


def explode_periods(series: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Explode each row into one per ``period`` (e.g. week or month), adding ``period_start``."""
    stack_args = ", ".join(
        f"'{period}', trunc(trade_date, '{period}')" for period in periods
    )
    return series.selectExpr(
        "*", f"stack({len(periods)}, {stack_args}) AS (period, period_start)"
    )


def with_benchmark(
    series: DataFrame, keys: list[str], benchmark: DataFrame
) -> DataFrame:
    """Add ``benchmark_close`` and ``benchmark_return``.

    ``benchmark`` has one row per date. Its return is computed after the join, so it spans the
    same two dates as the series return even where the series has a gap.
    """
    return series.join(F.broadcast(benchmark), "trade_date", "left").withColumn(
        "benchmark_return", daily_return("benchmark_close", keys)
    )


def with_kpis(
    series: DataFrame,
    keys: list[str],
    value_col: str,
    benchmark: DataFrame,
    short_window: int = TRADING_DAYS_PER_MONTH,
    long_window: int = TRADING_DAYS_PER_QUARTER,
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Add daily and cumulative return, rolling volatility, drawdown and rolling beta.

    Volatility is the annualised sample standard deviation of the last ``short_window`` and
    ``long_window`` returns. Beta requires ``long_window`` complete pairs of returns and non-zero
    benchmark variance.

    To process a series incrementally without its full history, supply the prior state in the
    ``first_value``, ``peak_value`` and ``max_drawdown_to_date`` columns. Leave them null on new
    rows, where they are computed from that state.
    """

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in series.columns else F.lit(None)

    df = with_benchmark(series, keys, benchmark).withColumns(
        {
            "daily_return": daily_return(value_col, keys),
            "first_value": F.first(
                F.coalesce(col_or_null("first_value"), value_col)
            ).over(cumulative_window(keys)),
            "peak_value": F.max(F.greatest(col_or_null("peak_value"), value_col)).over(
                cumulative_window(keys)
            ),
        }
    )
    current_drawdown = relative_change(value_col, "peak_value")
    max_drawdown = F.min(
        F.least(col_or_null("max_drawdown_to_date"), current_drawdown)
    ).over(cumulative_window(keys))
    # Aggregates skip nulls but propagate NaN, so use NaN to flag windows with a missing return.
    df = df.withColumns(
        {
            "cumulative_return": relative_change(value_col, "first_value"),
            "drawdown": current_drawdown,
            "max_drawdown_to_date": max_drawdown,
            "_r": F.expr("coalesce(daily_return, double('NaN'))"),
            "_b": F.expr("coalesce(benchmark_return, double('NaN'))"),
        }
    )
    df = _with_moments(_with_moments(df, keys, short_window), keys, long_window)
    volatility_exprs = [
        f"nanvl(sqrt(_rr{n} * {n * periods_per_year} / {n - 1}), NULL) AS vol_{n}d_ann"
        for n in sorted({short_window, long_window})
    ]
    return df.selectExpr(
        *series.drop("max_drawdown_to_date").columns,
        "daily_return",
        "cumulative_return",
        *volatility_exprs,
        "drawdown",
        "max_drawdown_to_date",
        f"nanvl(try_divide(_rb{long_window}, _bb{long_window}), NULL) AS beta_{long_window}d",
    )


def _with_moments(df: DataFrame, keys: list[str], window_size: int) -> DataFrame:
    """Add rolling means and population covariances of both returns over ``window_size`` rows.

    Spark re-aggregates a sliding frame for every row, so a long window is computed by merging
    three equal subwindows (Chan, Golub and LeVeque, 1979). Unlike differences of running sums,
    this loses no precision after a price spike has left the window.
    """
    if f"_r{window_size}" in df.columns:
        return df
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY trade_date"
    if window_size % 3 or window_size == 3:
        frame = f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
        return df.selectExpr(
            "*",
            *(f"avg(_{x}) {frame} AS _{x}{window_size}" for x in "rb"),
            *(
                f"covar_pop(_{x}, _{y}) {frame} AS _{x}{y}{window_size}"
                for x, y in _MOMENTS
            ),
        )

    subwindow_size = window_size // 3
    df = _with_moments(df, keys, subwindow_size)
    subwindow_moments = df.selectExpr(
        "*",
        *(f"_{name}{subwindow_size} AS _{name}_0" for name in ("r", "b", *_MOMENTS)),
        *(
            f"lag(_{name}{subwindow_size}, {i * subwindow_size}) OVER ({window_spec}) AS _{name}_{i}"
            for name in ("r", "b", *_MOMENTS)
            for i in (1, 2)
        ),
    )

    def mean(name: str) -> str:
        return f"(_{name}_0 + _{name}_1 + _{name}_2) / 3"

    def covar_of_means(x: str, y: str) -> str:
        pairs = ((0, 1), (0, 2), (1, 2))
        return " + ".join(
            f"(_{x}_{i} - _{x}_{j}) * (_{y}_{i} - _{y}_{j}) / 9" for i, j in pairs
        )

    return subwindow_moments.selectExpr(
        *df.columns,
        *(f"{mean(x)} AS _{x}{window_size}" for x in "rb"),
        *(
            f"{mean(x + y)} + {covar_of_means(x, y)} AS _{x}{y}{window_size}"
            for x, y in _MOMENTS
        ),
    )
