"""Tests that validate models against exact results, brute force and held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import bar, line, raw, weekdays
from tidebook.analytics.book import Book
from tidebook.analytics.market import Market
from tidebook.analytics.securities import security_risk
from tidebook.models import comovement, queries, style, volatility
from tidebook.silver.holdings import clean_holdings
from tidebook.silver.prices import clean_prices
from tidebook.sources.raw import read_raw


def to_pandas(data):
    return (data.toArrow() if hasattr(data, "toArrow") else data).to_pandas()


def truncate_to_month(days):
    return days.map(lambda day: day.replace(day=1))


def reference_profiles(folder):
    returns = to_pandas(run_sql_definition("security_returns", folder))
    wide = returns.pivot(index="ticker", columns="trade_date", values="daily_return")
    wide = wide[(wide.count(axis=1) >= 63) & (wide.nunique(axis=1) > 1)]
    centred = wide.sub(wide.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def reference_similarities(vectors):
    return vectors @ vectors.T - 9 * np.eye(len(vectors))


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_own_label_does_not_leak_into_sector_prediction(spark, odd_dir):
    market = Market.from_raw(spark, odd_dir)
    profiles = read_raw(spark, odd_dir, "security_profiles")
    before, after = (
        comovement.infer_sectors(market, labels)
        .where("ticker = 'SPY'")
        .drop("known_sector")
        for labels in (profiles, profiles.replace("Funds", "Fuels", "sector"))
    )
    assert_same_rows(before, after)


def test_predictions_ignore_ticker_names_and_constant_prices_get_zero_confidence(
    spark, odd_dir
):
    closes = Market.from_raw(spark, odd_dir).closes
    profiles = read_raw(spark, odd_dir, "security_profiles")

    def reverse_tickers(df):
        return df.withColumn("ticker", F.reverse("ticker"))

    baseline = comovement.infer_sectors(Market(closes), profiles).toArrow()
    renamed = comovement.infer_sectors(
        Market(reverse_tickers(closes)), reverse_tickers(profiles)
    )
    assert_same_rows(baseline, reverse_tickers(renamed))
    assert to_pandas(baseline).set_index("ticker").confidence["FLAT"] == 0


def test_style_fit_recovers_weights_from_thousands_of_sectors_across_blocks(spark):
    days = weekdays(date(2024, 1, 1), 70)
    returns = np.random.default_rng(0).normal(0, 0.01, (3000, len(days)))
    prices = np.cumprod(1 + np.array([0.5, 0.3, 0.2]) @ returns[:3])
    bars = raw(
        spark,
        "price_bars",
        [bar("A", *quote) for quote in zip(days, prices, strict=True)],
    )
    holdings = clean_holdings(raw(spark, "raw_holdings", [line("P", days[0], "A", 1)]))
    sectors, day_indices = np.indices(returns.shape).reshape(2, -1)
    levels = {"sector": sectors.astype(str), "day": day_indices + 1}
    levels = pa.table(levels | {"index_level": np.cumprod(1 + returns, axis=1).ravel()})
    book = Book(Market(clean_prices(bars)), holdings)
    fit = to_pandas(
        style.fit_style_weights(
            book, spark.createDataFrame(levels), levels_per_block=80_000
        )
    )
    weights = fit.set_index("sector").weight
    assert len(fit) == 3000 and fit.fit_error.max() < 1e-9
    np.testing.assert_allclose(weights[["0", "1", "2"]], [0.5, 0.3, 0.2], atol=1e-6)


def test_risk_clusters_converge_near_best_local_kmeans_cost(spark, large_dir):
    actual = to_pandas(queries.security_risk_clusters(spark, large_dir))
    points = np.c_[
        np.log(actual.vol_63d_ann), actual.beta_63d, actual.max_drawdown_to_date
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_distances(centroids):
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_kmeans_cost(seed):
        rng = np.random.default_rng(seed)
        centroids = points[[seed]]
        while len(centroids) < 5:
            sq_dists = compute_distances(centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        for _ in range(40):
            centroids = compute_centroids(compute_distances(centroids).argmin(axis=1))
        return (compute_distances(centroids).min(axis=1) ** 2).sum()

    distances = compute_distances(compute_centroids(actual.cluster))
    np.testing.assert_allclose(
        actual.distance, distances[actual.index, actual.cluster], atol=1e-9
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.99
    assert (actual.distance**2).sum() <= 1.15 * min(
        map(compute_kmeans_cost, range(100))
    )


def test_forecast_beats_recent_volatility_on_held_out_months(spark, large_dir):
    forecasts = to_pandas(queries.volatility_forecast(spark, large_dir))
    assert (
        np.isfinite(forecasts.forecast_vol).all() and forecasts.forecast_vol.min() >= 0
    )

    def compute_log_mse(estimate):
        return (np.log((estimate + 0.01) / (forecasts.realised_vol + 0.01)) ** 2).mean()

    assert compute_log_mse(forecasts.forecast_vol) < 0.9 * compute_log_mse(
        forecasts.recent_vol
    )


def test_forecast_has_no_lookahead_bias(spark, small_dir):
    closes = Market.from_raw(spark, small_dir).closes
    cutoff = date(2024, 3, 1)
    through_march = "trade_date < DATE '2024-04-01'"
    full_forecast, truncated_forecast = (
        volatility.forecast(security_risk(Market(prices)), cutoff).drop("realised_vol")
        for prices in (closes, closes.where(through_march))
    )
    assert_same_rows(full_forecast.where(through_march), truncated_forecast)
