"""Validate the arguments of ingest runs and plan their feed requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.conventions import BENCHMARK
from tidebook.functions.feed_json import bar_count
from tidebook.functions.rules import first_failed_rule
from tidebook.functions.text import parse_strict_date, ticker_list
from tidebook.operators.skew import salted_join

REQUEST_KEY = ["run_id", "ticker", "start_date", "end_date"]


def validate_runs(runs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return each run with normalised ``tickers``, parsed dates and a validation ``verdict``.

    A daily run with no tickers defaults to the benchmark. A backfill must list the benchmark
    explicitly, because beta cannot be computed without its history.
    """
    use_default = F.expr("run_mode = 'daily' AND coalesce(tickers, '') = ''")
    cleaned = runs.select(
        "run_id",
        "run_mode",
        ticker_list(F.when(use_default, benchmark).otherwise(F.col("tickers"))).alias(
            "tickers"
        ),
        parse_strict_date("start_date").alias("start_date"),
        parse_strict_date("end_date").alias("end_date"),
    )
    rules = {
        "bad_mode": F.expr("run_mode NOT IN ('backfill', 'daily')"),
        "bad_date": F.expr("start_date IS NULL OR end_date IS NULL"),
        "end_before_start": F.expr("end_date < start_date"),
        "no_tickers": F.expr("size(tickers) = 0"),
        "no_benchmark": F.expr("run_mode = 'backfill'")
        & ~F.array_contains("tickers", benchmark),
    }
    return cleaned.withColumn("verdict", first_failed_rule(rules, "accepted"))


def build_run_report(runs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Report each run's verdict and the number of feed requests it would make."""
    return validate_runs(runs, benchmark).selectExpr(
        "run_id",
        "array_join(tickers, ',') AS ticker_list",
        "start_date",
        "end_date",
        "verdict",
        """CASE WHEN verdict != 'accepted' THEN 0L
                WHEN run_mode = 'backfill' THEN size(tickers)
                ELSE size(tickers) * (datediff(end_date, start_date) + 1L) END AS request_count""",
    )


def get_requested_ranges(runs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return one row per accepted run and distinct ticker, with the run's date range."""
    return (
        validate_runs(runs, benchmark)
        .filter("verdict = 'accepted'")
        .withColumn("ticker", F.explode(F.array_distinct("tickers")))
        .select("run_id", "run_mode", "ticker", "start_date", "end_date")
        .repartition("run_id", "ticker")
    )


def plan_requests(runs: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Expand accepted runs into one request per ticker, and per calendar day for daily runs."""
    days_expr = "if(run_mode = 'daily', sequence(start_date, end_date), NULL)"
    return (
        get_requested_ranges(runs, benchmark)
        .selectExpr("*", f"explode_outer({days_expr}) AS day")
        .withColumns(
            {column: F.coalesce("day", column) for column in ("start_date", "end_date")}
        )
        .drop("day")
    )


def find_pending_requests(
    runs: DataFrame, responses: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return planned requests with no successful response, so a restart fetches only those.

    Daily requests accept any body because it is stored raw; backfills require an array of bars.
    """
    attempts = responses.select(
        *REQUEST_KEY,
        "response_id",
        "fetched_at",
        "http_status",
        F.expr("http_status <=> 200 AND body IS NOT NULL AS answered"),
        (F.expr("http_status <=> 200") & bar_count(F.col("body")).isNotNull()).alias(
            "has_bars"
        ),
    ).distinct()
    outcomes = attempts.groupBy(*REQUEST_KEY).agg(
        F.expr("count(*) AS attempts"),
        F.expr(
            "max(struct(fetched_at, response_id, http_status)).http_status AS last_status"
        ),
        F.expr("bool_or(answered) AS answered"),
        F.expr("bool_or(has_bars) AS has_bars"),
    )
    return (
        plan_requests(runs, benchmark)
        .join(outcomes, REQUEST_KEY, "left")
        .filter("if(run_mode = 'daily', answered, has_bars) IS NOT TRUE")
        .selectExpr(*REQUEST_KEY, "coalesce(attempts, 0) AS attempts", "last_status")
    )


def get_prices_for_runs(
    runs: DataFrame, prices: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return Silver prices for each accepted run's tickers within its inclusive date range.

    The join key includes the month so a one-day run is not joined to a ticker's full history.
    The join is salted to handle skew on the benchmark, which nearly every run requests.
    """
    months_expr = "sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)"
    run_months = get_requested_ranges(runs, benchmark).selectExpr(
        *REQUEST_KEY, f"explode({months_expr}) AS month"
    )
    prices_with_month = prices.withColumn("month", F.trunc("trade_date", "month"))
    return (
        salted_join(run_months, prices_with_month, ["ticker", "month"], ["run_id"])
        .filter("trade_date BETWEEN start_date AND end_date")
        .select("run_id", *prices.columns)
    )
