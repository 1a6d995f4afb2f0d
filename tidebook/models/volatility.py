"""Pooled regression model that forecasts each security's volatility one trading month ahead."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.conventions import (
    PRICE_KEY,
    TRADING_DAYS_PER_MONTH,
    TRADING_DAYS_PER_YEAR,
)
from tidebook.operators.series import date_window, cumulative_window
from tidebook.session import materialize

# Added before the log transform so that zero volatility gives a finite value.
VOLATILITY_FLOOR = 0.01
# Absolute daily returns are clipped to this value, as larger ones are mostly one-off feed errors.
MAX_MOVE = 0.1
# Caps the exponent so that exp does not overflow a double.
_MAX_EXPONENT = 700.0


def _log_volatility(volatility: Column) -> Column:
    return F.log(volatility + VOLATILITY_FLOOR)


def forecast(risk: DataFrame, cut_off: date) -> DataFrame:
    """Forecast ``vol_21d_ann`` 21 rows ahead for ``security_risk`` rows on or after ``cut_off``.

    A pooled HAR-style regression (Corsi, 2009) estimates how far volatility reverts from its
    recent level toward its weekly, monthly, quarterly and long-run levels. Training uses only
    rows whose label was known before the cut-off. If there are none, the forecast falls back to
    recent volatility.
    """
    features = materialize(_with_features(risk))
    log_recent_vol = _log_volatility(F.col("recent_vol"))
    training = features.filter(
        (F.col("known_on") < cut_off) & F.isnotnull("realised_vol")
    ).select(
        array_to_vector(F.col("gaps")).alias("features"),
        (_log_volatility(F.col("realised_vol")) - log_recent_vol).alias("label"),
    )
    prediction = F.col("recent_vol")
    if not training.isEmpty():
        regression = LinearRegression(
            solver="normal", regParam=1e-3, standardization=False
        )
        model = regression.fit(training)
        terms = (
            F.col("gaps")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        log_prediction = F.least(
            sum(terms, log_recent_vol + model.intercept), F.lit(_MAX_EXPONENT)
        )
        prediction = F.greatest(F.exp(log_prediction) - VOLATILITY_FLOOR, F.lit(0.0))
    return features.filter(F.col("trade_date") >= cut_off).select(
        *PRICE_KEY, "recent_vol", "realised_vol", prediction.alias("forecast_vol")
    )


def _with_features(risk: DataFrame) -> DataFrame:
    """Compute the regression features and forward realised volatility for each row.

    ``gaps`` holds the log differences between four other volatility levels and the recent one.
    """
    window = date_window(["ticker"])
    abs_return = F.expr(
        f"if(abs(daily_return) > {MAX_MOVE}, {MAX_MOVE}D, abs(daily_return))"
    )
    week, month = (
        window.rowsBetween(1 - days, 0) for days in (5, TRADING_DAYS_PER_MONTH)
    )
    means = [
        F.avg(abs_return).over(frame)
        for frame in (week, month, cumulative_window(["ticker"]))
    ]
    levels = [
        F.col("vol_63d_ann"),
        *(mean * TRADING_DAYS_PER_YEAR**0.5 for mean in means),
    ]
    log_diffs = [
        _log_volatility(level) - _log_volatility(F.col("vol_21d_ann"))
        for level in levels
    ]
    return risk.select(
        *PRICE_KEY,
        "vol_63d_ann",
        F.array(*log_diffs).alias("gaps"),
        F.col("vol_21d_ann").alias("recent_vol"),
        F.lead("vol_21d_ann", TRADING_DAYS_PER_MONTH)
        .over(window)
        .alias("realised_vol"),
        F.lead("trade_date", TRADING_DAYS_PER_MONTH).over(window).alias("known_on"),
    ).filter("vol_63d_ann IS NOT NULL")
