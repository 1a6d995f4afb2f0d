"""Transform uploaded CSV lines into Silver holdings and the portfolio dimension."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.bronze.stored import stored_lines
from tidebook.conventions import HOLDING_KEY, HOLDINGS_SOURCE, SNAPSHOT_KEY
from tidebook.functions.numbers import is_finite_positive
from tidebook.functions.rules import Rules, first_failed_rule, passes_all_rules
from tidebook.functions.text import (
    normalize_ticker,
    parse_decimal,
    parse_leading_date,
    parse_once,
)
from tidebook.functions.times import run_timestamp_lit
from tidebook.operators.calendar import collect_distinct_dates
from tidebook.operators.ranking import number_rows
from tidebook.operators.skew import salted_join
from tidebook.session import run_concurrently, materialize
from tidebook.sources.lakehouse import Lakehouse
from tidebook.sources.tables import build_partition_filter


def standardize_lines(lines: DataFrame) -> DataFrame:
    """Normalise and parse the four input fields, preserving each original line in ``raw``."""
    return (
        lines.withColumn("raw", F.struct("*"))
        .withColumn("portfolio_name", F.trim("portfolio_name"))
        .withColumn("as_of_date", parse_once(parse_leading_date("as_of_date")))
        .withColumn("ticker", normalize_ticker(F.col("ticker")))
        .withColumn(
            "quantity", parse_once(parse_decimal(F.col("quantity"), non_finite=True))
        )
    )


def _build_validation_rules(strict: bool) -> Rules:
    rules = {
        "null_name": F.isnull("raw.portfolio_name"),
        "null_date": F.isnull("raw.as_of_date"),
        "bad_date": F.isnull("as_of_date"),
        "null_ticker": F.isnull("raw.ticker"),
        "null_quantity": F.isnull("raw.quantity"),
        "bad_quantity": F.isnull("quantity"),
        "not_positive": F.expr("quantity <= 0"),
    }
    if strict:
        rules |= {
            "blank_name": F.expr("portfolio_name = ''"),
            "blank_ticker": F.expr("ticker = ''"),
            "not_finite": ~is_finite_positive("quantity"),
        }
    return rules


def is_valid_line(strict: bool = False) -> Column:
    """Return a predicate for standardised lines with all required fields and a positive quantity.

    ``strict`` also rejects blank names, blank tickers and non-finite quantities.
    """
    return passes_all_rules(_build_validation_rules(strict))


def get_valid_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Standardise raw lines and return those that pass validation."""
    return standardize_lines(lines).filter(is_valid_line(strict)).drop("raw")


def get_invalid_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the raw lines that fail validation, with the first failed rule as ``reason``."""
    reason = first_failed_rule(_build_validation_rules(strict)).alias("reason")
    return standardize_lines(lines).select("raw.*", reason).filter("reason IS NOT NULL")


def clean_holdings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Deduplicate valid lines by portfolio name, date and ticker, keeping the largest quantity."""
    return (
        get_valid_lines(lines, strict)
        .groupBy(*HOLDING_KEY)
        .agg(F.max("quantity").alias("quantity"))
    )


def store_holdings(
    lake: Lakehouse,
    lines: DataFrame,
    run_time: datetime | None = None,
    strict: bool = False,
) -> None:
    """Clean raw lines, then overwrite their date partitions and the portfolio dimension.

    Portfolio IDs are assigned from the names in ``lines``, so pass every upload; use
    ``merge_uploads`` for incremental loads. Previously merged quantities take precedence.
    """
    holdings = clean_holdings(lines, strict)
    if lake.holding_amendments.exists():
        amendments = lake.holding_amendments.read()
        holdings = holdings.join(amendments, HOLDING_KEY, "left_anti").unionByName(
            amendments
        )
    holdings = materialize(holdings)
    portfolios = _assign_portfolio_ids(holdings)
    _write(
        lake,
        _with_ingestion_metadata(_with_portfolio_ids(holdings, portfolios), run_time),
        portfolios,
    )


def load_holdings(
    lake: Lakehouse, run_time: datetime | None = None, strict: bool = False
) -> DataFrame:
    """Load Silver from the files in Bronze, log the invalid lines and return all lines read."""
    lines = stored_lines(lake)
    run_concurrently(
        lake.spark,
        lambda: store_holdings(lake, lines, run_time, strict),
        lambda: lake.log("rejected_holdings", get_invalid_lines(lines, strict)),
    )
    return lines


def merge_uploads(
    lake: Lakehouse,
    lines: DataFrame,
    run_time: datetime | None = None,
    load_id: str = "merged",
) -> DataFrame:
    """Upsert newly uploaded lines into Silver, replacing quantities even with smaller ones.

    A new portfolio name shifts subsequent IDs, so every date partition with a new line or a stale
    ID is rewritten. Returns the merged holdings with each row's ``origin`` (kept, replaced or
    inserted), ``previous_quantity`` and its portfolio's ``previous_portfolio_id``. Valid lines are
    persisted as amendments in Bronze, and invalid lines are logged under ``load_id``.
    """
    cleaned = materialize(clean_holdings(lines))
    run_concurrently(
        lake.spark,
        lambda: lake.holding_amendments.upsert(cleaned, HOLDING_KEY),
        lambda: lake.log("rejected_holdings", get_invalid_lines(lines), load_id),
    )
    existing = lake.holdings.read().withColumnRenamed("portfolio_id", "stored_id")
    uploads = _with_ingestion_metadata(cleaned, run_time).selectExpr(
        *HOLDING_KEY, "struct(quantity, source, ingested_at) AS upload"
    )
    merged = materialize(
        existing.join(uploads, HOLDING_KEY, "full").selectExpr(
            *HOLDING_KEY,
            *(
                f"coalesce(upload.{c}, {c}) AS {c}"
                for c in ("quantity", "source", "ingested_at")
            ),
            "stored_id",
            "quantity AS previous_quantity",
            """CASE WHEN upload IS NULL THEN 'kept'
                    WHEN stored_id IS NULL THEN 'inserted'
                    ELSE 'replaced' END AS origin""",
        )
    )
    previous_ids = merged.groupBy("portfolio_name").agg(
        F.max("stored_id").alias("previous_portfolio_id")
    )
    portfolios = number_rows(previous_ids, ["portfolio_name"], "portfolio_id")
    merged = materialize(_with_portfolio_ids(merged, portfolios))
    changed_rows = merged.filter("origin != 'kept' OR stored_id != portfolio_id")
    rows_to_write = merged.filter(
        build_partition_filter(
            "as_of_date", collect_distinct_dates(changed_rows, "as_of_date")
        )
    )
    _write(lake, rows_to_write, portfolios)
    return merged.select(
        *("portfolio_id", *HOLDING_KEY, "quantity", "origin"),
        *("previous_portfolio_id", "previous_quantity"),
    )


def classify_snapshot_changes(merged: DataFrame) -> DataFrame:
    """Classify each snapshot in the output of ``merge_uploads`` as new, changed or kept."""
    quantity_before, quantity_after = (
        F.when(is_finite_positive(c), F.col(c))
        for c in ("previous_quantity", "quantity")
    )
    origin = F.when(F.count("previous_quantity") == 0, "new")
    origin = origin.when(
        F.bool_and(quantity_before.eqNullSafe(quantity_after)), "kept"
    ).otherwise("changed")
    return merged.groupBy(*SNAPSHOT_KEY).agg(origin.alias("origin"))


def _assign_portfolio_ids(holdings: DataFrame) -> DataFrame:
    portfolio_names = holdings.select("portfolio_name").distinct()
    return number_rows(portfolio_names, ["portfolio_name"], "portfolio_id")


def _with_portfolio_ids(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    return salted_join(
        holdings, portfolios, ["portfolio_name"], ["as_of_date", "ticker"]
    )


def _with_ingestion_metadata(
    holdings: DataFrame, run_time: datetime | None
) -> DataFrame:
    ingested_at = F.date_trunc("second", run_timestamp_lit(run_time))
    return holdings.withColumns(
        {"source": F.lit(HOLDINGS_SOURCE), "ingested_at": ingested_at}
    )


def _write(lake: Lakehouse, holdings: DataFrame, portfolios: DataFrame) -> None:
    run_concurrently(
        lake.spark,
        lambda: lake.holdings.replace_partitions(holdings),
        lambda: lake.portfolios.overwrite(portfolios),
    )
