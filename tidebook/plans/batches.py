"""Resumable backfill of price history in monthly batches."""

import logging
from calendar import monthrange
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.conventions import PRICE_VALUE_COLUMNS
from tidebook.session import folder_exists
from tidebook.silver.prices import (
    with_ingestion_metadata,
    valid_bars,
    deduplicate_bars,
    write_prices,
)
from tidebook.sources.lakehouse import SILVER_PRICES_SCHEMA, Lakehouse
from tidebook.sources.tables import Table, build_partition_filter

logger = logging.getLogger(__name__)

BATCH_LOG_SCHEMA = """
    month_start date, valid_bars bigint, silver_rows bigint, tickers bigint, trading_dates int,
    run_number int
"""


def get_batch_log(lake: Lakehouse) -> Table:
    """Return the batch log table: one row per completed batch, with its counts and run number."""
    return Table(lake.spark, f"{lake.logs}/price_batches", BATCH_LOG_SCHEMA)


def load_in_batches(
    lake: Lakehouse,
    bars: DataFrame,
    run_time: datetime | None = None,
    max_batches: int | None = None,
) -> None:
    """Load pending months into Silver, oldest first.

    A batch is logged only after its partitions are written, so a partially written batch is
    retried and overwrites its own rows. Bars are cleaned once and staged by month in the lakehouse.
    A restart loads the staged months without rereading ``bars``; other months are deferred to the
    next run.
    """
    batch_log = get_batch_log(lake)
    completed_batches = dict(
        batch_log.read().select("month_start", "run_number").collect()
    )
    run_number = max(completed_batches.values(), default=0) + 1

    staged = _stage_pending_bars(
        lake, bars, ~build_partition_filter("month_start", completed_batches)
    )
    batches = staged.groupBy("month_start").agg(
        F.sum("copies"), F.collect_set("trade_date")
    )
    for month_start, bar_count, dates in sorted(batches.collect())[:max_batches]:
        prices = with_ingestion_metadata(
            staged.filter(build_partition_filter("month_start", [month_start])),
            run_time,
        )
        month_end = month_start.replace(
            day=monthrange(month_start.year, month_start.month)[1]
        )
        write_prices(lake, prices, run_time, (month_start, month_end))
        batch_log.append(
            lake.prices.read_partitions(dates).selectExpr(
                f"DATE '{month_start}' AS month_start",
                f"{bar_count}L AS valid_bars",
                "count(*) AS silver_rows",
                "count(DISTINCT ticker) AS tickers",
                f"{len(dates)} AS trading_dates",
                f"{run_number} AS run_number",
            )
        )
        logger.info("run %d finished the batch of %s", run_number, month_start)


def _stage_pending_bars(
    lake: Lakehouse, bars: DataFrame, is_pending: Column
) -> DataFrame:
    """Stage and return deduplicated bars for pending months, reusing staged data if available."""
    schema = f"{SILVER_PRICES_SCHEMA}, copies bigint, month_start date"
    staging = Table(lake.spark, f"{lake.silver}/staged_prices", schema, "month_start")
    has_success_marker = folder_exists(lake.spark, f"{staging.path}/_SUCCESS")
    if not has_success_marker or staging.read().filter(is_pending).isEmpty():
        month_start = F.trunc("trade_date", "month")
        pending = (
            valid_bars(bars).withColumn("month_start", month_start).filter(is_pending)
        )
        deduplicated = deduplicate_bars(
            pending, PRICE_VALUE_COLUMNS, F.expr("count(*) AS copies")
        )
        staging.overwrite(
            with_ingestion_metadata(deduplicated, None).withColumn(
                "month_start", month_start
            )
        )
    return staging.read().filter(is_pending)
