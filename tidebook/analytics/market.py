"""Market price data shared by all analytics."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.conventions import BENCHMARK, PRICE_KEY
from tidebook.functions.numbers import is_finite_positive
from tidebook.operators.calendar import TradingCalendar, collect_distinct_dates
from tidebook.operators.series import daily_return
from tidebook.silver.prices import clean_closes
from tidebook.sources.raw import read_raw


class Market:
    """Adjusted closes from the Silver layer and the series derived from them.

    Every date in Silver counts as a trading date, but only finite, positive prices are valid.
    """

    def __init__(
        self,
        prices: DataFrame,
        benchmark: str = BENCHMARK,
        calendar: TradingCalendar | None = None,
    ):
        self._known_calendar = calendar
        self.spark = prices.sparkSession
        self.benchmark_ticker = benchmark
        self.closes = prices.select(*PRICE_KEY, "adj_close")
        self.usable = self.closes.filter(is_finite_positive("adj_close"))

    @classmethod
    def from_raw(
        cls, spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
    ) -> "Market":
        """Build a market from a directory of raw tables, cleaning the prices on read."""
        return cls(clean_closes(read_raw(spark, data_dir, "price_bars")), benchmark)

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The trading calendar, derived from the price dates unless one was provided."""
        return self._known_calendar or TradingCalendar(
            self.spark, collect_distinct_dates(self.closes)
        )

    @cached_property
    def benchmark(self) -> DataFrame:
        """Valid ``benchmark_close`` prices, with at most one row per ``trade_date``."""
        benchmark_prices = self.usable.filter(F.col("ticker") == self.benchmark_ticker)
        return benchmark_prices.selectExpr("trade_date", "adj_close AS benchmark_close")

    @cached_property
    def returns(self) -> DataFrame:
        """Each ticker's ``daily_return`` between consecutive valid prices."""
        return_col = daily_return("adj_close", ["ticker"]).alias("daily_return")
        return self.usable.select(*PRICE_KEY, return_col).filter(
            "daily_return IS NOT NULL"
        )


def find_changed_prices(before: Market, after: Market) -> DataFrame:
    """Return each ticker and date whose valid price was added, removed or changed."""
    old = before.usable.withColumnRenamed("adj_close", "price_before")
    new = after.usable.withColumnRenamed("adj_close", "price_after")
    return old.join(new, PRICE_KEY, "full").filter(
        "price_before IS DISTINCT FROM price_after"
    )
