"""Trading calendar lookups and packing of daily series into calendar-aligned arrays."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, date_col: str = "trade_date") -> list[date]:
    """Collect a column's sorted distinct dates. The result size is bounded by the calendar."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


class TradingCalendar:
    """Mapping between trading dates and a 1-based ``day`` index.

    Decades of history take only a few thousand rows, so the lookup tables are broadcast.
    """

    def __init__(self, spark: SparkSession, dates: Iterable[date]):
        self.spark = spark
        self.dates = sorted(dates)
        self.last_day = len(self.dates)
        self.days = self._lookup(
            day=pa.array(range(1, self.last_day + 1), pa.int32()),
            trade_date=pa.array(self.dates, pa.date32()),
        )

    def _lookup(self, **columns: pa.Array) -> DataFrame:
        return F.broadcast(self.spark.createDataFrame(pa.table(columns)))

    def with_day(self, df: DataFrame) -> DataFrame:
        """Add the ``day`` index for each row's ``trade_date``."""
        return df.join(self.days, "trade_date")

    def with_date(self, df: DataFrame) -> DataFrame:
        """Add the ``trade_date`` for each row's ``day`` index."""
        return df.join(self.days, "day")

    def nearest_days(self, as_of_dates: list[date]) -> DataFrame:
        """Build a lookup table from each ``as_of_date`` to its nearest trading days.

        ``start_day`` is the first trading day on or after the date, or ``last_day + 1`` if there
        is none. ``base_day`` is the last trading day on or before it, or 0 if there is none.
        """
        return self._lookup(
            as_of_date=pa.array(as_of_dates, pa.date32()),
            start_day=pa.array(
                [bisect_left(self.dates, d) + 1 for d in as_of_dates], pa.int32()
            ),
            base_day=pa.array(
                [bisect_right(self.dates, d) for d in as_of_dates], pa.int32()
            ),
        )

    def pack(
        self, series: DataFrame, value_col: str, *aggs: Column, carry: bool = False
    ) -> DataFrame:
        """Pack ``value_col`` into a ``curve`` array per ticker, from ``first_day`` to the last day.

        Missing days are null. With ``carry`` they are forward-filled, and the ``is_quoted`` array
        flags the observed values. ``series`` must have at most one row per ticker and date, so
        group size is bounded by the calendar. ``aggs`` are additional per-ticker aggregates.
        """

        def dense_array_expr(observed: str, fill_value: str) -> str:
            gap = (
                f"coalesce(get(points, i + 1).day, {self.last_day + 1}) - point.day - 1"
            )
            segment = f"concat(array({observed}), array_repeat({fill_value}, {gap}))"
            return f"flatten(transform(points, (point, i) -> {segment}))"

        arrays = [
            f"{dense_array_expr('point.value', 'point.value' if carry else 'NULL')} AS curve"
        ]
        if carry:
            arrays.append(f"{dense_array_expr('true', 'false')} AS is_quoted")
        points = F.expr(
            f"sort_array(collect_list(struct(day, {value_col} AS value))) AS points"
        )
        # Repartition first, as a map-side collect_list would not reduce the shuffle size.
        return (
            self.with_day(series.repartition("ticker"))
            .groupBy("ticker")
            .agg(points, *aggs)
            .selectExpr("* EXCEPT (points)", "points[0].day AS first_day", *arrays)
        )

    def unpack(self, curves: DataFrame, value_col: str) -> DataFrame:
        """Explode the output of ``pack`` back into the original series, partitioned by ticker."""
        is_observed = (
            "is_quoted[i]"
            if "is_quoted" in curves.columns
            else f"{value_col} IS NOT NULL"
        )
        return (
            curves.repartition("ticker")
            .selectExpr("*", f"posexplode(curve) AS (i, {value_col})")
            .filter(is_observed)
            .selectExpr("ticker", "first_day + i AS day", value_col)
            .transform(self.with_date)
        )


def pad_curve() -> Column:
    """Left-pad a packed ``curve`` with nulls so that it starts on day 1."""
    return F.expr("concat(array_repeat(double(NULL), first_day - 1), curve)")
