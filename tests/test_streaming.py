"""Tests for streaming jobs with out-of-order data, duplicate delivery and pre-commit crashes."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from tests.rows import (
    NAN,
    collect_as_set,
    bar,
    make_correction,
    list_data_files,
    later,
    line,
    raw,
    make_response,
    weekdays,
    write_raw,
)
from tidebook.silver.holdings import clean_holdings
from tidebook.streaming.feed import LandingMonitor, ResponseBars
from tidebook.streaming.figures import PortfolioValues, SecurityDrawdowns
from tidebook.streaming.runner import replay
from tidebook.streaming.silver import CurrentHoldings, PriceCorrections, SilverPrices

DAYS = weekdays(date(2024, 1, 29), 6)
JOBS = {
    "stream_response_bars": ResponseBars,
    "stream_landing_monitor": LandingMonitor,
    "stream_silver_prices": SilverPrices,
    "stream_price_corrections": PriceCorrections,
    "stream_current_holdings": CurrentHoldings,
    "stream_portfolio_value": PortfolioValues,
    "stream_security_drawdown": SecurityDrawdowns,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    pick, tickers = rng.choice, ["SPY", "AAA", "BBB"]
    prices = [*(float(price) for price in range(5, 20)), NAN, None]
    body = [
        {"date": "2024-01-29", "adjClose": 1},
        {},
        {"date": "2024-01-30", "volume": 2},
    ]
    return write_raw(
        tmp_path_factory.mktemp("arrivals"),
        price_bars=[
            bar(
                pick(tickers),
                pick(DAYS),
                pick(prices),
                landed_at=later(pick([0, 300, 300.5])),
            )
            for _ in range(50)
        ],
        price_corrections=[
            make_correction(
                pick(tickers), pick(DAYS), pick([None, 1.0, 2.0]), pick([0, 1, 2])
            )
            for _ in range(30)
        ],
        raw_holdings=[
            line(pick("PQR"), pick(DAYS[:3]), pick(tickers), pick(prices))
            for _ in range(20)
        ],
        feed_responses=[
            make_response(
                1,
                "AAA",
                "2024-01-29",
                "2024-01-30",
                body,
                pick([200, 200, 429]),
                100 * hours,
            )
            for hours in range(8)
        ],
    )


def test_portfolio_values_include_only_fully_priced_days(spark, lake):
    january, february, june = *DAYS[2:4], date(2024, 6, 3)
    raw_holdings = raw(
        spark, "raw_holdings", [line("P", january, ticker, 1) for ticker in "AB"]
    )
    job = PortfolioValues(lake, clean_holdings(raw_holdings))
    batches = [
        ([bar("A", january, 1.0)], set()),
        ([bar("B", january, 1.0)], {(january, 2, None)}),
        ([bar(t, february, 2.0) for t in "AB"], {(january, 2, None), (february, 4, 1)}),
        ([bar("B", january, NAN)], {(february, 4, None)}),
        ([bar(t, june, 3.0) for t in "AB"], {(february, 4, None), (june, 6, 0.5)}),
    ]
    for batch_id, (bars, expected) in enumerate(batches):
        job.apply(raw(spark, "price_bars", bars), batch_id)
        assert (
            collect_as_set(
                job.result(), "trade_date", "portfolio_value", "daily_return"
            )
            == expected
        )


def test_drawdowns_update_incrementally_and_recompute_for_late_bars(spark, lake):
    job = SecurityDrawdowns(lake, buckets=1, compact_every=2)
    batches = [
        ({0: 10.0, 1: 8.0, 2: NAN}, (2, DAYS[0], -0.2)),
        ({3: 10.0, 4: 9.0}, (4, DAYS[0], -0.2)),
        ({1: 20.0, 2: 1.0}, (4, DAYS[1], 9 / 20 - 1)),
    ]
    for batch_id, (prices, (priced_days, peak_date, max_drawdown)) in enumerate(
        batches
    ):
        bars = [bar("A", DAYS[day], price) for day, price in prices.items()]
        job.apply(raw(spark, "price_bars", bars), batch_id)
        [row] = job.result().collect()
        assert (row.priced_days, row.peak_date) == (priced_days, peak_date)
        assert row.max_drawdown == pytest.approx(max_drawdown)
    assert len(list_data_files(job.closes.path)) == 2


def test_late_bar_rewrites_only_affected_month_partitions(spark, lake):
    raw_holdings = raw(
        spark, "raw_holdings", [line(ticker, DAYS[0], ticker, 1) for ticker in "AB"]
    )
    job = PortfolioValues(lake, clean_holdings(raw_holdings))
    job.apply(
        raw(spark, "price_bars", [bar(t, day, 1.0) for t in "AB" for day in DAYS]), 0
    )
    old_files = list_data_files(job.values.path)
    job.apply(raw(spark, "price_bars", [bar("UNHELD", DAYS[0], 2.0)]), 1)
    assert list_data_files(job.values.path) == old_files
    job.apply(raw(spark, "price_bars", [bar("A", DAYS[0], 2.0)]), 2)
    assert {p.parent.name for p in old_files - list_data_files(job.values.path)} == {
        "month=2024-01-01"
    }
    nonzero_returns = job.result().filter("daily_return != 0").collect()
    assert (
        nonzero_returns == [("A", DAYS[0], DAYS[1], 1, -0.5)]
        and job.result().count() == 12
    )


def test_small_updates_are_visible_immediately_but_defer_compaction(spark, lake):
    job = CurrentHoldings(lake, buckets=1, pending_batches=3)
    job.apply(
        raw(spark, "raw_holdings", [line(f"P{n}", DAYS[1], "A", 1) for n in range(50)]),
        0,
    )
    old_files = list_data_files(job.holdings.path)
    batches = [
        (line("P0", DAYS[2], "B", 2), {("B", 2)}, 51),
        (line("P0", DAYS[0], "C", 9), {("B", 2)}, 52),
        (line("P0", DAYS[2], "B", 3), {("B", 3)}, 50),
    ]
    for batch_id, (upload, expected, stored_row_count) in enumerate(batches, 1):
        assert old_files <= list_data_files(job.holdings.path)
        job.apply(raw(spark, "raw_holdings", [upload]), batch_id)
        assert (
            collect_as_set(
                job.result().filter("portfolio_name = 'P0'"), "ticker", "quantity"
            )
            == expected
        )
        assert job.holdings.read().count() == stored_row_count


def test_bulk_load_with_single_arrival_time_replays_in_multiple_batches(
    spark, tmp_path
):
    data_dir = write_raw(
        tmp_path, price_bars=[bar("A", DAYS[0], 1.0) for _ in range(60)]
    )
    sizes = []
    writer = replay(spark, data_dir, "price_bars").writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda batch, _: sizes.append(batch.count())
    ).start().awaitTermination()
    assert len(sizes) == 3 and sum(sizes) == 60
