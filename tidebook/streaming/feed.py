"""Streaming jobs for feed ingestion: parsing responses and monitoring landed bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.bronze.responses import classify_responses, response_bars
from tidebook.conventions import BENCHMARK
from tidebook.functions.times import utc_date, utc_hour
from tidebook.session import run_concurrently, materialize
from tidebook.silver.prices import is_valid_bar, standardize_bars
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.tables import Table
from tidebook.streaming.ledger import append_new_records
from tidebook.streaming.runner import StreamingJob

BAR_LOG_SCHEMA = """
    response_id bigint, bar_no int, ticker string, partition_date string, adj_close double,
    volume bigint, fetched_at timestamp, month date
"""
LANDINGS_SCHEMA = "bar_id bigint, hour_start timestamp, lag_days int, is_benchmark boolean, month date"
HOURLY_COUNTS_SCHEMA = """
    hour_start timestamp, bars bigint, invalid_bars bigint, benchmark_bars bigint,
    late_bars bigint, max_lag_days int, month date
"""


class ResponseBars(StreamingJob):
    """Parses feed responses into a Bronze bar log, ingesting each response exactly once."""

    name = "response_bars"
    source = "feed_responses"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self.bars = Table(
            self.spark,
            f"{lake.bronze}/bar_log",
            BAR_LOG_SCHEMA,
            "month",
            ("fetched_at",),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append bars that are not already in the bar log, and log rejected responses."""
        rejected_responses = (
            classify_responses(batch_df).filter("reason IS NOT NULL").distinct()
        )
        key_columns = ["response_id", "bar_no"]
        run_concurrently(
            self.spark,
            lambda: append_new_records(
                self.bars, response_bars(batch_df), key_columns, "fetched_at"
            ),
            lambda: self.log("rejected_responses", rejected_responses, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the bar log."""
        return self.bars.read().drop("month")


class LandingMonitor(StreamingJob):
    """Counts landed, invalid and late bars per UTC hour.

    A bar is late if it lands more than one day after its trade date.
    """

    name = "landing_monitor"
    source = "price_bars"

    def __init__(self, lake: Lakehouse, benchmark: str = BENCHMARK):
        super().__init__(lake)
        self.benchmark = benchmark
        self.landings = self.table("landings", LANDINGS_SCHEMA, "month", "hour_start")
        self.hours = self.table("hourly_counts", HOURLY_COUNTS_SCHEMA, "month")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new landing records, then recompute the counts for the affected hours."""
        is_valid = is_valid_bar()
        lag_days = F.datediff(utc_date("landed_at"), "trade_date")
        landings = standardize_bars(batch_df).select(
            "bar_id",
            utc_hour("landed_at").alias("hour_start"),
            F.when(is_valid, lag_days).alias("lag_days"),
            (is_valid & (F.col("ticker") == self.benchmark)).alias("is_benchmark"),
        )
        stored_landings = append_new_records(
            self.landings, landings, ["bar_id"], "hour_start"
        )
        hourly_counts = stored_landings.groupBy("month", "hour_start").agg(
            F.expr("count(*) AS bars"),
            F.expr("count_if(lag_days IS NULL) AS invalid_bars"),
            F.expr("count_if(is_benchmark) AS benchmark_bars"),
            F.expr("count_if(lag_days > 1) AS late_bars"),
            F.expr("max(lag_days) AS max_lag_days"),
        )
        self.hours.upsert(materialize(hourly_counts), ["hour_start"])

    def result(self) -> DataFrame:
        """Return the hourly counts."""
        return self.hours.read().drop("month")
