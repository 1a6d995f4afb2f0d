"""Streaming jobs that incrementally update portfolio values and security drawdowns.

Both append each batch's maximum closes to a log. Reads deduplicate the log by taking the maximum
close per ticker and date, so appending a batch twice does not affect the results.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.analytics.book import Book, find_snapshots_holding
from tidebook.analytics.market import Market
from tidebook.conventions import SNAPSHOT_KEY
from tidebook.functions.numbers import hash_bucket, is_finite_positive
from tidebook.operators.calendar import TradingCalendar, collect_distinct_dates
from tidebook.operators.series import daily_return, cumulative_window
from tidebook.operators.skew import broadcast_if_small
from tidebook.session import materialize
from tidebook.silver.prices import clean_closes, get_max_closes
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.tables import build_partition_filter
from tidebook.streaming.runner import StreamingJob

CLOSES_SCHEMA = "ticker string, trade_date date, adj_close double"
PORTFOLIO_VALUES_SCHEMA = """
    portfolio_name string, as_of_date date, trade_date date, portfolio_value double,
    daily_return double, month date
"""
DRAWDOWNS_SCHEMA = """
    ticker string, priced_days int, last_date date, last_price double, peak_date date,
    peak_price double, drawdown double, max_drawdown double, seen_through date, bucket int
"""


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("trade_date", "month"))


class PortfolioValues(StreamingJob):
    """Publishes each snapshot's daily value once fully priced, and updates it on late data.

    ``holdings`` are Silver holdings and stay fixed while the job runs.
    """

    name = "portfolio_values"
    source = "price_bars"

    def __init__(self, lake: Lakehouse, holdings: DataFrame | None = None):
        super().__init__(lake)
        self.holdings = materialize(
            lake.holdings.read() if holdings is None else holdings
        )
        self.closes = self.table(
            "closes", f"{CLOSES_SCHEMA}, month date", "month", "trade_date"
        )
        self.values = self.table(
            "values", PORTFOLIO_VALUES_SCHEMA, "month", "trade_date"
        ).in_place

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Revalue snapshots holding the batch's tickers on its dates, using all prices so far."""
        new_closes = materialize(_with_month(clean_closes(batch)))
        dates = collect_distinct_dates(new_closes)
        if not dates:
            return
        self.closes.append(new_closes)
        months = {day.replace(day=1) for day in dates}
        stored_closes = self.closes.read_partitions(months).filter(
            build_partition_filter("trade_date", dates)
        )
        affected_snapshots = broadcast_if_small(
            find_snapshots_holding(self.holdings, new_closes)
        )
        if not affected_snapshots.isEmpty():
            # Repartition by ticker to avoid a second shuffle when building the price curves.
            closes = get_max_closes(stored_closes.repartition("ticker"))
            market = Market(closes, calendar=TradingCalendar(self.spark, dates))
            book = Book(
                market,
                self.holdings.join(affected_snapshots, SNAPSHOT_KEY, "left_semi"),
            )
            self._publish(affected_snapshots, book.values, dates)

    def _publish(
        self, snapshots: DataFrame, new_values: DataFrame, dates: list[date]
    ) -> None:
        """Replace the values of ``snapshots`` on ``dates`` and recompute their later returns.

        Each snapshot's previous value comes from the preceding month. Older months are read only
        for snapshots missing from that month, and only months with changed rows are rewritten.
        """
        columns = [
            *SNAPSHOT_KEY,
            "trade_date",
            "portfolio_value",
            "daily_return AS former_return",
        ]
        first_month = dates[0].replace(day=1)
        previous_month = F.add_months(F.lit(first_month), -1)
        stored = self.values.read().join(snapshots, SNAPSHOT_KEY, "left_semi")
        retained = stored.filter(
            (F.col("month") >= previous_month)
            & ~build_partition_filter("trade_date", dates)
        )
        recent = materialize(
            new_values.selectExpr(*columns).union(retained.selectExpr(*columns))
        )
        lookback_keys = (
            recent.groupBy(*SNAPSHOT_KEY)
            .agg(F.min("trade_date").alias("earliest"))
            .filter(
                (F.col("earliest") >= first_month)
                & (F.col("as_of_date") < previous_month)
            )
        )
        older = stored.filter(F.col("month") < previous_month).selectExpr(*columns)
        recomputed = materialize(
            _with_month(
                recent.union(
                    older.join(broadcast_if_small(lookback_keys), SNAPSHOT_KEY, "semi")
                )
            )
            .withColumn("daily_return", daily_return("portfolio_value", SNAPSHOT_KEY))
            .filter(F.col("month") >= first_month)
        )
        changed = recomputed.filter("daily_return IS DISTINCT FROM former_return")
        months = {day.replace(day=1) for day in dates}.union(
            self.values.partitions_of(changed)
        )
        self.values.replace_keys(
            list(months),
            snapshots,
            recomputed.filter(build_partition_filter("month", months)),
        )

    def result(self) -> DataFrame:
        """Return the published portfolio values."""
        return self.values.read().drop("month")


class SecurityDrawdowns(StreamingJob):
    """Tracks each security's last price, peak and maximum drawdown as bars arrive in any order.

    Its tables are hash-partitioned by ticker into ``buckets``, which must stay the same for their
    lifetime. Every ``compact_every`` batches, the next log bucket is compacted into sorted files.
    """

    name = "security_drawdowns"
    source = "price_bars"

    def __init__(self, lake: Lakehouse, buckets: int = 16, compact_every: int = 8):
        super().__init__(lake)
        self.buckets = buckets
        self.compact_every = compact_every
        self.closes = self.table(
            "closes", f"{CLOSES_SCHEMA}, bucket int", "bucket", "ticker"
        )
        self.figures = self.table("figures", DRAWDOWNS_SCHEMA, "bucket")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update each ticker's metrics incrementally, or fully recompute them if a bar is late."""
        bucket = hash_bucket(["ticker"], self.buckets)
        new_closes = materialize(clean_closes(batch).withColumn("bucket", bucket))
        self.closes.append(new_closes)
        ticker_state = materialize(
            new_closes.groupBy("ticker", "bucket")
            .agg(F.expr("min(trade_date) AS earliest"))
            .join(self.figures.read(), ["ticker", "bucket"])
        )
        late = ticker_state.filter("earliest <= seen_through")
        on_time = ticker_state.filter("earliest > seen_through")
        # Files are sorted by ticker, so a ticker range filter enables data skipping.
        scan_bounds = late.select(
            F.collect_set("bucket"), F.min("ticker"), F.max("ticker")
        ).first()
        history = self.closes.read_partitions(scan_bounds[0]).filter(
            F.col("ticker").between(*scan_bounds[1:])
        )
        closes = get_max_closes(
            new_closes.unionByName(history.join(late, "ticker", "left_semi"))
        )
        segments = _to_daily_segments(closes)
        merged = _merge_segments(
            segments.unionByName(on_time.select(*segments.columns))
        )
        self.figures.upsert(
            materialize(merged.withColumn("bucket", bucket)), ["ticker"]
        )

        compaction_index, batches_since_compaction = divmod(
            batch_id + 1, self.compact_every
        )
        if not batches_since_compaction:
            to_compact = self.closes.read_partitions([compaction_index % self.buckets])
            self.closes.replace_partitions(
                get_max_closes(to_compact).withColumn("bucket", bucket)
            )

    def result(self) -> DataFrame:
        """Return drawdown metrics for every ticker with a valid price."""
        return (
            self.figures.read().filter("priced_days > 0").drop("seen_through", "bucket")
        )


def _to_daily_segments(closes: DataFrame) -> DataFrame:
    """Convert closes to one-day segments, with null last and peak fields for invalid prices."""
    return closes.withColumn("usable", is_finite_positive("adj_close")).selectExpr(
        "ticker",
        "int(usable) AS priced_days",
        "if(usable, trade_date, NULL) AS last_date",
        "if(usable, adj_close, NULL) AS last_price",
        "last_date AS peak_date",
        "last_price AS peak_price",
        "0D AS max_drawdown",
        "trade_date AS seen_through",
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Aggregate each ticker's consecutive segments. Only the first may span multiple days."""
    first_peak_date = (
        "min_by(peak_date, (-peak_price, peak_date)) FILTER (WHERE priced_days > 0)"
    )
    running_peak = F.max("peak_price").over(cumulative_window(["ticker"]))
    return (
        segments.withColumnRenamed("seen_through", "trade_date")
        .withColumn("fall", F.col("last_price") / running_peak - 1)
        .groupBy("ticker")
        .agg(
            F.expr("int(sum(priced_days)) AS priced_days"),
            F.expr("max(last_date) AS last_date"),
            F.expr("max_by(last_price, last_date) AS last_price"),
            F.expr(first_peak_date).alias("peak_date"),
            F.expr("max(peak_price) AS peak_price"),
            F.expr("min(least(max_drawdown, fall)) AS max_drawdown"),
            F.expr("max(trade_date) AS seen_through"),
        )
        .withColumn("drawdown", F.expr("last_price / peak_price - 1"))
    )
