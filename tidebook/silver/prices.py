"""Transform Bronze bars into Silver prices, with one row per ticker and trade date."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.bronze.stored import stored_bars
from tidebook.conventions import PRICE_KEY, PRICE_SOURCE, PRICE_VALUE_COLUMNS
from tidebook.functions.numbers import is_finite_positive
from tidebook.functions.rules import Rules, first_failed_rule, passes_all_rules
from tidebook.functions.text import parse_leading_date, parse_once
from tidebook.functions.times import run_timestamp_lit
from tidebook.operators.calendar import collect_distinct_dates
from tidebook.operators.winners import deduplicate_by_max
from tidebook.session import run_concurrently, materialize
from tidebook.sources.files import (
    ALL_DATES,
    DateRange,
    list_dates,
    format_range_name,
    in_date_range,
)
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.tables import build_partition_filter

_PRECEDENCE = ["adj_close", "bar_id"]


def standardize_bars(bars: DataFrame) -> DataFrame:
    """Rename raw bar or correction columns to match Silver and add a parsed ``trade_date``.

    Tickers are not normalized.
    """
    column_mapping = {
        f"{name}_price": name for name in ("open", "high", "low", "close")
    }
    trade_date = parse_once(parse_leading_date("bar_date"))
    return bars.withColumnsRenamed(column_mapping).withColumn("trade_date", trade_date)


def _build_validation_rules(strict: bool, span: DateRange) -> Rules:
    rules = {
        "null_ticker": F.isnull("ticker"),
        "null_date": F.isnull("bar_date"),
        "bad_date": F.isnull("trade_date"),
        "null_adj_close": F.isnull("adj_close"),
        "misfiled": ~in_date_range(F.col("trade_date"), *span),
    }
    if strict:
        rules |= {
            "blank_ticker": F.trim("ticker") == "",
            "unusable_price": ~is_finite_positive("adj_close"),
        }
    return rules


def is_valid_bar(strict: bool = False, span: DateRange = ALL_DATES) -> Column:
    """Check that a standardized bar has a ticker, a parseable date and an adjusted close.

    ``strict`` also rejects blank tickers and prices that are not finite and positive. Bars dated
    outside ``span`` are rejected because writing one would overwrite its entire date partition.
    """
    return passes_all_rules(_build_validation_rules(strict, span))


def valid_bars(
    bars: DataFrame, strict: bool = False, span: DateRange = ALL_DATES
) -> DataFrame:
    """Standardize raw bars and return those that pass validation."""
    return standardize_bars(bars).filter(is_valid_bar(strict, span))


def invalid_bars(
    bars: DataFrame, strict: bool = False, span: DateRange = ALL_DATES
) -> DataFrame:
    """Return rejected bars with their raw values and the first failed rule as ``reason``."""
    rejected_bars = standardize_bars(bars).filter(~is_valid_bar(strict, span))
    audit_columns = ("bar_id", "ticker", "bar_date", "adj_close", "landed_at")
    return rejected_bars.select(
        *(column for column in audit_columns if column in bars.columns),
        first_failed_rule(_build_validation_rules(strict, span)).alias("reason"),
    )


def deduplicate_bars(
    bars: DataFrame, value_columns: list[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the highest ``adj_close``, then ``bar_id``."""
    other_columns = [column for column in value_columns if column not in _PRECEDENCE]
    candidates = bars.selectExpr(*PRICE_KEY, *_PRECEDENCE, *other_columns)
    return deduplicate_by_max(candidates, PRICE_KEY, _PRECEDENCE, *extra_aggs)


def clean_prices(
    bars: DataFrame, *value_columns: str, strict: bool = False
) -> DataFrame:
    """Validate and deduplicate raw bars. Pass ``value_columns`` to scan and shuffle fewer columns."""
    return deduplicate_bars(
        valid_bars(bars, strict), [*value_columns] or PRICE_VALUE_COLUMNS
    ).drop("bar_id")


def get_max_closes(df: DataFrame) -> DataFrame:
    """Return the highest ``adj_close`` per ticker and date."""
    return df.groupBy(*PRICE_KEY).agg(F.max("adj_close").alias("adj_close"))


def clean_closes(bars: DataFrame) -> DataFrame:
    """Return only the Silver adjusted closes, which need no tie-breaker and so avoid a sort."""
    return get_max_closes(valid_bars(bars))


def with_ingestion_metadata(prices: DataFrame, run_time: datetime | None) -> DataFrame:
    """Add the ingestion timestamp and source system columns."""
    return prices.withColumns(
        {
            "ingested_at_utc": run_timestamp_lit(run_time),
            "source_system": F.lit(PRICE_SOURCE),
        }
    )


def read_amendments(lake: Lakehouse, span: DateRange = ALL_DATES) -> DataFrame:
    """Read the recorded corrections, deletions and merged bars for a date range."""
    start, end = span
    month_filter = in_date_range(F.col("month"), start and start.replace(day=1), end)
    return lake.price_amendments.read().filter(
        month_filter & in_date_range(F.col("trade_date"), start, end)
    )


def apply_changes(
    lake: Lakehouse,
    changes: DataFrame,
    run_time: datetime | None = None,
    loaded_prices: DataFrame | None = None,
) -> None:
    """Upsert one Silver row per change, or delete the row where ``adj_close`` is null.

    If given, ``loaded_prices`` first replaces all existing rows for its dates. Only loaded or
    changed partitions are read or rewritten, and partitions left without rows are cleared. Inputs
    should be materialized.
    """
    has_price_by_date = dict(
        changes.groupBy("trade_date").agg(F.count("adj_close") > 0).collect()
    )
    loaded_dates = (
        [] if loaded_prices is None else collect_distinct_dates(loaded_prices)
    )
    base_prices = lake.prices.read_partitions(has_price_by_date.keys() - loaded_dates)
    if loaded_prices is not None:
        base_prices = base_prices.unionByName(
            loaded_prices.select(*base_prices.columns)
        )
    unchanged_rows = base_prices.join(changes, PRICE_KEY, "left_anti")
    upserts = with_ingestion_metadata(changes.filter("adj_close IS NOT NULL"), run_time)

    dates_to_clear = {
        day for day, has_price in has_price_by_date.items() if not has_price
    }
    if dates_to_clear:
        dates_to_clear.difference_update(
            collect_distinct_dates(
                unchanged_rows.filter(
                    build_partition_filter("trade_date", dates_to_clear)
                )
            )
        )
    merged_rows = unchanged_rows.unionByName(
        upserts.selectExpr(*unchanged_rows.columns)
    )
    lake.prices.replace_partitions(merged_rows, [*has_price_by_date, *loaded_dates])
    lake.prices.clear_partitions(dates_to_clear)


def write_prices(
    lake: Lakehouse, prices: DataFrame, run_time: datetime | None, span: DateRange
) -> None:
    """Overwrite the Silver date partitions in ``prices``, reapplying the amendments in ``span``."""
    if lake.price_amendments.exists():
        apply_changes(lake, read_amendments(lake, span), run_time, materialize(prices))
    else:
        lake.prices.replace_partitions(prices, list_dates(*span))


def store_prices(
    lake: Lakehouse,
    bars: DataFrame,
    run_time: datetime | None = None,
    strict: bool = False,
    span: DateRange = ALL_DATES,
) -> None:
    """Clean raw bars and overwrite their Silver date partitions, preserving corrections."""
    deduplicated_bars = deduplicate_bars(
        valid_bars(bars, strict, span), PRICE_VALUE_COLUMNS
    )
    write_prices(
        lake, with_ingestion_metadata(deduplicated_bars, run_time), run_time, span
    )


def load_prices(
    lake: Lakehouse,
    run_time: datetime | None = None,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load Silver prices from Bronze and log invalid and out-of-range bars.

    Returns the deduplicated and rejected bars, with ``copies`` counting the input bars each row
    represents. The JSON is parsed once and only the returned rows are checkpointed. A date range
    prunes the Bronze partitions read.
    """
    span = (start, end)
    is_valid = is_valid_bar(strict, span)
    bars = materialize(
        _collapse_valid_duplicates(standardize_bars(stored_bars(lake, span)), is_valid)
    )
    rejected_bars = invalid_bars(bars.filter(~is_valid), strict, span)
    run_concurrently(
        lake.spark,
        lambda: write_prices(
            lake,
            with_ingestion_metadata(bars.filter(is_valid), run_time),
            run_time,
            span,
        ),
        lambda: lake.log("rejected_bars", rejected_bars, format_range_name(*span)),
    )
    return bars


def _collapse_valid_duplicates(bars: DataFrame, is_valid: Column) -> DataFrame:
    """Deduplicate valid bars, preserving each invalid bar by giving it a unique grouping key.

    The bars are read directly from files, so the generated IDs are stable across task retries.
    """
    reject_no = F.when(~is_valid, F.monotonically_increasing_id()).alias("reject_no")
    candidates = bars.select(
        *PRICE_KEY, reject_no, "bar_id", *PRICE_VALUE_COLUMNS, "bar_date"
    )
    row_count = F.count("*").alias("copies")
    return deduplicate_by_max(
        candidates, [*PRICE_KEY, "reject_no"], _PRECEDENCE, row_count
    ).drop("reject_no")
