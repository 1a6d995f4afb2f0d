"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest

from tests.rows import collect_as_set, bar, list_data_files, line, raw, weekdays
from tidebook.analytics import queries, risk
from tidebook.analytics.book import Book
from tidebook.analytics.market import Market
from tidebook.silver.holdings import clean_holdings
from tidebook.silver.prices import clean_closes, store_prices
from tidebook.sources.tables import Table


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(df):
    return re.findall(r"\bExchange (\w+)", get_physical_plan(df))


def test_benchmark_scan_prunes_columns_and_pushes_down_ticker_filter(spark, small_dir):
    plan = get_physical_plan(Market.from_raw(spark, small_dir).benchmark)
    assert "ReadSchema: struct<ticker:string,bar_date:string,adj_close:double>" in plan
    assert "EqualTo(ticker,SPY)" in plan
    assert "partial_max(adj_close" in plan


def test_reading_silver_by_date_prunes_partitions(spark, lake):
    day = date(2024, 1, 10)
    store_prices(lake, raw(spark, "price_bars", [bar("AAA", day, 1.0)]))
    plan = get_physical_plan(lake.prices.read_partitions([day]))
    assert re.search(r"PartitionFilters: \[[^]]*2024-01-10", plan)


def test_valuation_and_window_functions_shuffle_only_holdings(spark, small_dir):
    values = Book.from_raw(spark, small_dir).values
    assert find_shuffles(risk.find_drawdown_episodes(values)) == ["hashpartitioning"]


def test_only_rarely_held_curves_are_sliced_and_shuffled_above_broadcast_limit(spark):
    days = weekdays(date(2024, 1, 1), 100)
    bars = [
        bar(ticker, day, 1.0) for ticker in ("WIDE", "RARE", "IDLE") for day in days
    ]
    rows = [line(f"P{n}", days[0], "WIDE", 1) for n in range(9)] + [
        line("Q", days[90], "RARE", 1)
    ]
    market = Market(clean_closes(raw(spark, "price_bars", bars)))
    book = Book(
        market, clean_holdings(raw(spark, "raw_holdings", rows)), broadcast_bytes=1500
    )
    curve_sizes = book.priced().selectExpr("ticker", "size(curve) AS prices")
    assert (
        "BroadcastHashJoin [ticker"
        in get_physical_plan(curve_sizes).partition("Exchange")[0]
    )
    assert collect_as_set(curve_sizes, "*") == {("WIDE", 100), ("RARE", 10)}


@pytest.mark.parametrize(
    "query",
    [
        queries.security_risk_daily,
        queries.monthly_peer_ranks,
        queries.portfolio_overlap,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table = Table(session, str(tmp_path / "table"), "id bigint, day int", "day")
    table.overwrite(
        session.range(200_000).selectExpr("id", "if(id % 100 = 0, 2, 1) AS day")
    )
    assert len(list_data_files(f"{table.path}/day=1")) > 1
    assert table.read().count() == 200_000
