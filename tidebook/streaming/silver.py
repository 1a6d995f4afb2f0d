"""Streaming jobs that apply bars, corrections and holdings to the Silver layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.conventions import (
    HOLDING_KEY,
    PRICE_KEY,
    PRICE_VALUE_COLUMNS,
    SNAPSHOT_KEY,
)
from tidebook.functions.numbers import hash_bucket
from tidebook.operators.calendar import collect_distinct_dates
from tidebook.operators.skew import broadcast_if_small, salted_join
from tidebook.operators.winners import deduplicate_by_max
from tidebook.session import run_concurrently, materialize
from tidebook.silver.corrections import (
    invalid_corrections,
    latest_corrections,
    record_amendments,
    valid_corrections,
)
from tidebook.silver.holdings import get_invalid_lines, get_valid_lines
from tidebook.silver.prices import (
    apply_changes,
    invalid_bars,
    with_ingestion_metadata,
    valid_bars,
)
from tidebook.sources.lakehouse import SILVER_PRICES_SCHEMA, Lakehouse
from tidebook.sources.tables import Table, build_partition_filter
from tidebook.streaming.runner import StreamingJob

CORRECTIONS_SCHEMA = """
    ticker string, trade_date date, correction_id bigint, received_at timestamp, open double,
    high double, low double, close double, adj_close double, volume bigint, adj_volume bigint,
    original_adj_close double, month date
"""
AUDIT_SCHEMA = """
    ticker string, trade_date date, corrections bigint, correction_id bigint,
    received_at timestamp, original_adj_close double, adj_close double, is_withdrawn boolean,
    month date
"""
CURRENT_HOLDINGS_SCHEMA = """
    portfolio_name string, ticker string, as_of_date date, quantity double,
    last_uploaded_at timestamp, pending_batch bigint, bucket int
"""


class SilverPrices(StreamingJob):
    """Upserts incoming bars into Silver prices, keeping the highest price as the batch load does.

    Rows also store their ``bar_id`` as a tiebreaker, so results are independent of arrival order.
    The column is not visible to readers using the standard Silver schema.
    """

    name = "silver_prices"
    source = "price_bars"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        schema = f"{SILVER_PRICES_SCHEMA}, bar_id bigint"
        self.prices = Table(
            self.spark, lake.prices.path, schema, "trade_date", ("ticker",)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert valid bars, skipping keys that have been corrected, and log invalid bars."""
        run_concurrently(
            self.spark,
            lambda: self._upsert(with_ingestion_metadata(valid_bars(batch), None)),
            lambda: self.log("rejected_bars", invalid_bars(batch), batch_id),
        )

    def _upsert(self, bars: DataFrame) -> None:
        dates = collect_distinct_dates(bars)
        amendments = self.lake.price_amendments.read_partitions(
            day.replace(day=1) for day in dates
        )
        bars = bars.join(amendments, PRICE_KEY, "left_anti")
        stored = self.prices.read_partitions(dates)
        candidates = stored.unionByName(bars.selectExpr(*stored.columns))
        self.prices.replace_partitions(
            deduplicate_by_max(candidates, PRICE_KEY, ["adj_close", "bar_id"])
        )

    def result(self) -> DataFrame:
        """Return the stored prices with their source bar IDs."""
        return self.prices.read().select(*PRICE_KEY, *PRICE_VALUE_COLUMNS, "bar_id")


class PriceCorrections(StreamingJob):
    """Applies incoming corrections to stored Silver prices and audits every corrected bar."""

    name = "price_corrections"
    source = "price_corrections"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self.history = self.table("history", CORRECTIONS_SCHEMA, "month", "trade_date")
        self.audit = self.table("audit", AUDIT_SCHEMA, "month")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch to the history, then apply the latest correction for each affected bar.

        A late-arriving older correction therefore never overwrites a newer one. The history is
        written first and stores each bar's original price, which a retry could no longer read
        from Silver.
        """
        history, _ = run_concurrently(
            self.spark,
            lambda: self._record(valid_corrections(batch)),
            lambda: self.log(
                "rejected_corrections", invalid_corrections(batch), batch_id
            ),
        )
        latest = latest_corrections(history, F.expr("count(*) AS corrections"))
        latest = materialize(latest.withColumn("is_withdrawn", F.isnull("adj_close")))
        run_concurrently(
            self.spark,
            lambda: self.audit.upsert(latest, PRICE_KEY),
            lambda: apply_changes(self.lake, record_amendments(self.lake, latest)),
        )

    def _record(self, corrections: DataFrame) -> DataFrame:
        """Append new corrections and return the full correction history of the affected bars."""
        month = F.trunc("trade_date", "month")
        incoming = materialize(corrections.distinct().withColumn("month", month))
        dates = collect_distinct_dates(incoming)
        months = {day.replace(day=1) for day in dates}
        stored = self.history.read_partitions(months)

        bar_keys = incoming.select(*PRICE_KEY).distinct()
        known_originals = stored.selectExpr(
            *PRICE_KEY, "original_adj_close", "true AS is_known"
        )
        original_prices = (
            bar_keys.join(known_originals.distinct(), PRICE_KEY, "left")
            .join(self.lake.prices.read_partitions(dates), PRICE_KEY, "left")
            .selectExpr(
                *PRICE_KEY, "if(is_known, original_adj_close, adj_close) AS original"
            )
            .withColumnRenamed("original", "original_adj_close")
        )
        enriched = salted_join(incoming, original_prices, PRICE_KEY, ["correction_id"])
        self.history.append(enriched.join(stored, "correction_id", "left_anti"))
        history = self.history.read_partitions(months)
        return history.join(broadcast_if_small(bar_keys), PRICE_KEY, "left_semi")

    def result(self) -> DataFrame:
        """Return the audit table."""
        return self.audit.read().drop("month")


class CurrentHoldings(StreamingJob):
    """Maintains each portfolio's latest snapshot, handling late, partial and duplicate uploads.

    The table is hash-partitioned by portfolio name into ``buckets``, which must stay the same for
    its lifetime. Small updates are appended as pending rows. A bucket is compacted once pending
    rows make up ``pending_share`` of it or span ``pending_batches`` batches. Read the table through
    ``result``, which merges the pending rows.
    """

    name = "current_holdings"
    source = "raw_holdings"

    def __init__(
        self,
        lake: Lakehouse,
        buckets: int = 16,
        pending_share: float = 0.1,
        pending_batches: int = 64,
    ):
        super().__init__(lake)
        self.buckets = buckets
        self.pending_share = pending_share
        self.pending_batches = pending_batches
        self.holdings = self.table(
            "holdings", CURRENT_HOLDINGS_SCHEMA, "bucket", "portfolio_name"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into its portfolios' buckets. Newer snapshots supersede older ones."""
        run_concurrently(
            self.spark,
            lambda: self._merge(get_valid_lines(batch), batch_id),
            lambda: self.log("rejected_holdings", get_invalid_lines(batch), batch_id),
        )

    def _merge(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.withColumnRenamed("uploaded_at", "last_uploaded_at").withColumns(
            {
                "pending_batch": F.lit(batch_id).cast("bigint"),
                "bucket": hash_bucket(["portfolio_name"], self.buckets),
            }
        )
        affected_buckets = self.holdings.partitions_of(lines)
        combined = self.holdings.read_partitions(affected_buckets).unionByName(lines)
        if buckets_to_compact := self._due_buckets(combined):
            self.holdings.replace_partitions(
                _get_latest_holdings(
                    combined.filter(
                        build_partition_filter("bucket", buckets_to_compact)
                    )
                )
            )
        if len(buckets_to_compact) < len(affected_buckets):
            self.holdings.append(
                lines.filter(~build_partition_filter("bucket", buckets_to_compact))
            )

    def _due_buckets(self, df: DataFrame) -> list[int]:
        at_share_limit = F.count("pending_batch") >= self.pending_share * F.count("*")
        at_batch_limit = F.count_distinct("pending_batch") >= self.pending_batches
        buckets = df.groupBy("bucket").agg(
            (at_share_limit | at_batch_limit).alias("is_due")
        )
        return self.holdings.partitions_of(buckets.filter("is_due"))

    def result(self) -> DataFrame:
        """Return each portfolio's current holdings, merging pending rows on read."""
        df = self.holdings.read()
        pending_buckets = self.holdings.partitions_of(
            df.filter("pending_batch IS NOT NULL")
        )
        if pending_buckets:
            in_pending_bucket = build_partition_filter("bucket", pending_buckets)
            df = df.filter(~in_pending_bucket).unionByName(
                _get_latest_holdings(df.filter(in_pending_bucket))
            )
        return df.drop("pending_batch", "bucket")


def _get_latest_holdings(lines: DataFrame) -> DataFrame:
    """Return one row per holding in each portfolio's latest snapshot.

    Duplicates are merged by taking the maximum quantity and the latest upload time.
    """
    merged = materialize(
        lines.groupBy(*HOLDING_KEY, "bucket").agg(
            *(
                F.max(column).alias(column)
                for column in ("quantity", "last_uploaded_at")
            )
        )
    )
    latest_dates = merged.groupBy("portfolio_name").agg(
        F.max("as_of_date").alias("as_of_date")
    )
    current = salted_join(merged, latest_dates, SNAPSHOT_KEY, ["ticker"], "left_semi")
    return current.withColumn("pending_batch", F.lit(None).cast("bigint"))
