"""Tests for shuffle and disk usage of large jobs. All tickers, names and prices are synthetic."""

import random
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.rows import (
    collect_as_set,
    bar,
    list_data_files,
    line,
    raw,
    weekdays,
    write_raw,
)
from tidebook.analytics.correlation import pair_correlations
from tidebook.analytics.market import Market
from tidebook.models import comovement
from tidebook.session import run_concurrently, materialize
from tidebook.silver.holdings import clean_holdings
from tidebook.sources import tables
from tidebook.sources.tables import Table
from tidebook.streaming.figures import PortfolioValues

DAYS = weekdays(date(2024, 1, 1), 20)
TICKERS = ["SPY", "AAA", "BBB"]
MISSING_PRICE_KEY = ("BBB", DAYS[16])
PRICES = {
    (ticker, day): random.Random(f"{ticker}{day}").uniform(5, 15)
    for ticker in TICKERS
    for day in DAYS
    if (ticker, day) != MISSING_PRICE_KEY
}
BARS = [bar(*key, price) for key, price in PRICES.items()]
RAW_HOLDINGS = [
    line(f"P{n}", DAYS[n], ticker, n + 1) for n in range(8) for ticker in TICKERS
]
POSITIONS = {
    (f"P{n}", ticker, day, (n + 1) * price)
    for n in range(8)
    for (ticker, day), price in PRICES.items()
    if day >= DAYS[n] and day != MISSING_PRICE_KEY[1]
}


@pytest.fixture
def rebalanced(monkeypatch):
    """Record the columns of every DataFrame that is shuffled for a table write."""
    shuffled_columns = []
    original_clustered = tables.clustered

    def clustered_spy(df, *sort_columns):
        shuffled_columns.extend(df.columns)
        return original_clustered(df, *sort_columns)

    monkeypatch.setattr(tables, "clustered", clustered_spy)
    return shuffled_columns


def count_shuffle_records(df, column=None):
    """Execute ``df`` and count records per shuffle, optionally only for shuffles with ``column``."""

    def visit(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec" and column in (
            None,
            *plan.schema().fieldNames(),
        ):
            yield plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from visit(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            yield from visit(plan.plan())
        for i in range(plan.children().size()):
            yield from visit(plan.children().apply(i))

    df.collect()
    return list(visit(df._jdf.queryExecution().executedPlan()))


def test_writes_and_checkpoints_clean_up_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for folder in local_dirs
            for path in Path(folder).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    df = spark.range(1000).selectExpr("id", "int(id % 2) AS day").repartition(3)
    table = Table(spark, str(tmp_path / "table"), "id bigint, day int", "day")
    materialized, _ = run_concurrently(
        spark, lambda: materialize(df), lambda: table.overwrite(df)
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert materialized.count() == table.read().count() == 1000
    assert spark.conf.getAll == conf_before

    table.clear()
    assert table.read().isEmpty() and not list_data_files(table.path)


def test_replacing_keys_in_place_does_not_accumulate_small_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "id bigint, day int", "day").in_place
    for row_id in (0, 1, 2, 3, 1):
        keys = spark.range(row_id, row_id + 1)
        table.replace_keys([1], keys, keys.selectExpr("id", "1 AS day"))
    assert sorted(table.read().collect()) == [(row_id, 1) for row_id in range(4)]
    assert len(list_data_files(table.path)) == 2


def make_random_bars(num_tickers):
    rng = random.Random(1)
    days = weekdays(DAYS[0], 65)
    return [
        bar(f"T{n}", day, rng.uniform(5, 15))
        for n in range(num_tickers)
        for day in days
    ]


def test_return_vectors_are_shuffled_once_per_shard_not_per_cell(spark, tmp_path):
    market = Market.from_raw(
        spark, write_raw(tmp_path, price_bars=make_random_bars(80))
    )
    peers = comovement.find_correlated_peers(market)
    assert count_shuffle_records(peers, "vector") == [80, 80]
    assert len(collect_as_set(peers, "ticker", "peer")) == 80 * 5


def test_sector_votes_shuffle_unlabelled_vectors_once_and_labelled_vectors_twice(
    spark, tmp_path
):
    market = Market.from_raw(
        spark, write_raw(tmp_path, price_bars=make_random_bars(80))
    )
    securities = comovement.build_return_vectors(market).selectExpr(
        "ticker AS shape",
        "vector",
        "if(length(ticker) = 3, 'Energy', NULL) AS known_sector",
    )
    votes = comovement._compute_sector_votes(securities, voters=7)
    assert sorted(count_shuffle_records(votes, "vector")) == [70, 80]
    assert len(collect_as_set(votes, "shape")) == 80


def test_streaming_portfolio_values_are_written_without_extra_shuffle(
    spark, lake, rebalanced
):
    job = PortfolioValues(
        lake, clean_holdings(raw(spark, "raw_holdings", RAW_HOLDINGS))
    )
    job.apply(raw(spark, "price_bars", BARS), 0)
    assert "portfolio_value" not in rebalanced
    expected_keys = {(name, day) for name, _, day, _ in POSITIONS}
    assert collect_as_set(job.result(), "portfolio_name", "trade_date") == expected_keys
