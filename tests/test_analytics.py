"""Analytics tests: worked examples, numerical edge cases and code paths specific to large data."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import bar, line, raw, weekdays
from tidebook.analytics import attribution, composition, continuous, risk
from tidebook.analytics.book import Book
from tidebook.analytics.market import Market
from tidebook.analytics.securities import security_risk
from tidebook.conventions import SNAPSHOT_KEY
from tidebook.operators.series import with_kpis
from tidebook.silver.holdings import clean_holdings
from tidebook.silver.prices import clean_closes
from tidebook.sources.raw import read_raw

START = date(2024, 1, 10)


def make_market(spark, **prices):
    bars = [
        bar(ticker, day, float(price))
        for ticker, series in prices.items()
        for day, price in zip(weekdays(START, len(series)), series, strict=True)
    ]
    return Market(clean_closes(raw(spark, "price_bars", bars)))


def make_book(market, **quantities):
    rows = [
        line("Example", START, ticker, quantity)
        for ticker, quantity in quantities.items()
    ]
    return Book(market, clean_holdings(raw(market.spark, "raw_holdings", rows)))


def collect_columns(df):
    return df.orderBy("trade_date").toArrow().to_pydict()


def test_kpis_match_worked_example_with_three_day_windows(spark):
    market = make_market(
        spark,
        AAA=[10, 12, 9, 11, 12],
        BBB=[20, 20, 17.2, 22, 22.2],
        SPY=[100, 105, 94.5, 106.3125, 108.9703125],
    )
    values = make_book(market, AAA=10, BBB=5).values
    kpis = collect_columns(
        with_kpis(values, SNAPSHOT_KEY, "portfolio_value", market.benchmark, 3, 3)
    )
    expected = {
        "portfolio_value": [200, 220, 176, 220, 231],
        "daily_return": [None, 0.1, -0.2, 0.25, 0.05],
        "cumulative_return": [0, 0.1, -0.12, 0.1, 0.155],
        "drawdown": [0, 0, -0.2, 0, 0],
        "max_drawdown_to_date": [0, 0, -0.2, -0.2, -0.2],
        "vol_3d_ann": [None, None, None, 3.637307, 3.579106],
        "beta_3d": [None, None, None, 2, 2],
    }
    assert {name: kpis[name] for name in expected} == {
        name: pytest.approx(series) for name, series in expected.items()
    }


def test_rolling_volatility_regains_precision_after_spike_leaves_window(spark):
    prices = [100 * 1.01**day for day in range(80)]
    prices[3] *= 1e9
    metrics = collect_columns(security_risk(make_market(spark, AAA=prices)))
    assert metrics["vol_21d_ann"][-1] == pytest.approx(0, abs=1e-12)
    assert metrics["vol_63d_ann"][-1] == pytest.approx(0, abs=1e-12)
    assert set(metrics["beta_63d"]) == {None}


def test_beta_is_null_for_constant_benchmark(spark):
    metrics = collect_columns(
        security_risk(make_market(spark, AAA=range(1, 70), SPY=[5] * 69))
    )
    assert set(metrics["beta_63d"]) == {None}


@pytest.mark.parametrize("decay", [0.94, 0.001])
def test_ewma_volatility_matches_recurrence_across_blocks(spark, decay):
    prices = 100 * np.cumprod(np.random.default_rng(0).normal(1, 0.02, 150))
    values = make_book(make_market(spark, AAA=prices), AAA=1).values
    returns = prices[1:] / prices[:-1] - 1
    variances = [returns[0] ** 2]
    for daily_return in returns[1:]:
        variances.append(decay * variances[-1] + (1 - decay) * daily_return**2)
    actual = collect_columns(risk.compute_ewma_volatility(values, decay))[
        "ewma_vol_ann"
    ]
    assert actual == pytest.approx(
        [math.sqrt(252 * variance) for variance in variances], rel=1e-10
    )


def test_time_weighted_returns_require_forward_filled_prices(spark):
    with pytest.raises(ValueError, match="carry=True"):
        continuous.time_weighted_returns(
            make_book(make_market(spark, AAA=[1, 2]), AAA=1)
        )


def test_turnover_matches_worked_example_with_unpriced_tickers(spark):
    day1, day2, day3 = weekdays(START, 3)
    positions = [
        (day1, "AAA", 10),
        (day1, "NONE", 1),
        (day2, "AAA", 4),
        (day2, "BBB", 5),
    ]
    rows = [line("P", *position) for position in positions]
    rows += [line("Q", day, "NONE", 1) for day in (day1, day3)]
    holdings = clean_holdings(raw(spark, "raw_holdings", rows))
    book = Book(make_market(spark, AAA=[1, 2, 3], BBB=[4, 4, 4]), holdings, carry=True)
    assert sorted(continuous.turnover(book).collect()) == [
        ("P", day2, day1, 20, 20, 12, 0.6, 1),
        ("Q", day3, day1, 0, 0, 0, None, 1),
    ]


def test_var_backtest_matches_worked_example(spark):
    rows = [
        (str(breaches), START, day < breaches)
        for breaches in (0, 5, 10)
        for day in range(100)
    ]
    backtest = risk.backtest_var(
        spark.createDataFrame(rows, [*SNAPSHOT_KEY, "is_breach"])
    )
    assert sorted(
        backtest.select("breaches", "likelihood_ratio", "is_rejected").collect()
    ) == [
        (0, pytest.approx(10.258659), True),
        (5, pytest.approx(0, abs=1e-9), False),
        (10, pytest.approx(4.130844), True),
    ]


def test_many_identical_portfolios_form_one_cluster(spark):
    identical_holdings = spark.range(30_000).selectExpr(
        "format_string('P%05d', id DIV 3) AS portfolio_name",
        "DATE '2024-01-10' AS as_of_date",
        "string(id % 3) AS ticker",
        "1D AS quantity",
    )
    clusters = (
        composition.cluster_by_overlap(identical_holdings)
        .groupBy("family", "family_size", "links")
        .count()
    )
    assert [tuple(row) for row in clusters.collect()] == [
        ("P00000", 10_000, 9_999, 10_000)
    ]


@pytest.fixture(scope="module")
def holdings(spark, odd_dir):
    return clean_holdings(read_raw(spark, odd_dir, "raw_holdings"))


@pytest.fixture(scope="module")
def split_books(spark, odd_dir, holdings):
    """Return books with split snapshots and a low broadcast limit, without and with forward fill."""
    market = Market.from_raw(spark, odd_dir)
    limits = {"holdings_per_part": 2, "broadcast_bytes": 2500}
    return [
        Book(market, holdings, forward_fill, **limits) for forward_fill in (False, True)
    ]


def test_contributions_sum_to_daily_return(spark, small_dir):
    book = Book.from_raw(spark, small_dir)
    daily_key = [*SNAPSHOT_KEY, "trade_date"]
    totals = (
        attribution.security_contributions(book)
        .groupBy(*daily_key)
        .agg(
            F.sum("contribution").alias("daily_return"), F.sum("weight").alias("weight")
        )
    )
    assert_same_rows(
        totals, book.values.selectExpr(*daily_key, "daily_return", "1D AS weight")
    )
