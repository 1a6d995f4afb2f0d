"""Return co-movement models: correlated peers, common factors and sector inference."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.analytics.market import Market
from tidebook.conventions import TRADING_DAYS_PER_QUARTER, UNKNOWN
from tidebook.operators.calendar import pad_curve
from tidebook.operators.skew import salted_join
from tidebook.operators.vectors import (
    find_nearest_neighbours,
    compute_principal_directions,
    project,
)
from tidebook.session import materialize
from tidebook.silver.securities import with_sector

# Factors with a smaller singular value explain negligible variance and are dropped.
MIN_SINGULAR_VALUE = 1e-6


def build_return_vectors(
    market: Market, min_days: int = TRADING_DAYS_PER_QUARTER
) -> DataFrame:
    """Build a ``vector`` of returns by trading day for tickers with at least ``min_days`` returns.

    Returns are mean-centred, zero-filled on missing days and L2-normalised, so dot products
    approximate correlations. For constant returns, ``moves`` is false and the vector is all zeros.
    """
    packed = market.calendar.pack(
        market.returns,
        "daily_return",
        F.expr("count(*) AS days"),
        F.expr("avg(daily_return) AS mean"),
        F.expr("stddev_pop(daily_return) * sqrt(count(*)) AS length"),
        F.expr("max(daily_return) > min(daily_return) AS moves"),
    )
    vector_expr = (
        "transform(curve, r -> coalesce(try_divide(r - mean, length), 0D)) AS vector"
    )
    eligible = packed.filter(f"days >= {min_days}").withColumn("curve", pad_curve())
    return materialize(eligible.selectExpr("ticker", "moves", vector_expr))


def find_correlated_peers(
    market: Market, k: int = 5, probe_fraction: float = 0.125
) -> DataFrame:
    """Find each security's top ``k`` peers. A higher ``probe_fraction`` improves recall."""
    vectors = build_return_vectors(market).filter("moves")
    return find_nearest_neighbours(vectors, vectors, k, probe_fraction)


def extract_common_factors(
    market: Market, num_factors: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return the security loadings and daily series of the top principal components of returns.

    Each factor's sign is chosen so that its largest-magnitude loading is positive.
    """
    vectors = build_return_vectors(market).filter("moves")
    dates = market.calendar.dates
    num_tickers = vectors.count()
    singular_values = np.empty(0)
    directions = np.empty((0, len(dates)))
    if num_tickers:
        singular_values, directions = compute_principal_directions(
            vectors, len(dates), num_factors
        )
    directions = directions[singular_values >= MIN_SINGULAR_VALUE]
    factor_ids = np.arange(1, len(directions) + 1, dtype=np.int32)

    loadings = materialize(
        project(vectors, directions)
        .selectExpr("ticker", "posexplode(coordinates) AS (i, loading)")
        .selectExpr("ticker", "i + 1 AS factor", "loading")
    )
    top_loadings = (
        loadings.groupBy("factor")
        .agg(F.expr("max_by(loading, abs(loading))"))
        .collect()
    )
    signs = np.sign([loading for _, loading in sorted(top_loadings)])
    variance_ratios = singular_values[: len(factor_ids)] ** 2 / max(num_tickers, 1)
    factors = pa.table(
        {"factor": factor_ids, "sign": signs, "explained_share": variance_ratios}
    )
    series = {
        "factor": factor_ids.repeat(len(dates)),
        "trade_date": pa.array(dates * len(factor_ids), pa.date32()),
        "value": (directions * signs[:, None]).ravel(),
    }
    signed = loadings.join(F.broadcast(market.spark.createDataFrame(factors)), "factor")
    return (
        signed.selectExpr(
            "ticker", "factor", "sign * loading AS loading", "explained_share"
        ),
        market.spark.createDataFrame(pa.table(series)),
    )


def infer_sectors(market: Market, profiles: DataFrame, voters: int = 7) -> DataFrame:
    """Predict each security's sector by a weighted vote of its nearest labelled neighbours.

    Votes are weighted by cubed return similarity and exclude the security's own label, so a
    ``known_sector`` that differs from the prediction may be mislabelled. ``confidence`` is the
    predicted sector's share of the vote. Securities with constant returns or no similar
    neighbours fall back to the most frequent label with confidence 0.
    """
    securities = materialize(
        with_sector(build_return_vectors(market), profiles).selectExpr(
            "ticker",
            "vector",
            "if(moves, hex(xxhash64(vector)), NULL) AS shape",
            f"nullif(sector, '{UNKNOWN}') AS known_sector",
        )
    )
    varying = securities.filter("shape IS NOT NULL")
    votes = (
        salted_join(
            varying.drop("vector"),
            _compute_sector_votes(varying, voters),
            ["shape"],
            ["ticker"],
        )
        .withColumn("weight", F.expr("weight + (twins - int(vote <=> known_sector))"))
        .filter("weight > 0")
        .groupBy("ticker")
        .agg(
            F.expr("max(struct(weight, vote)).vote AS winner"),
            F.expr("max(weight) / sum(weight) AS share"),
        )
    )
    predicted = F.coalesce("winner", _leave_one_out_mode(securities))
    return securities.join(votes, "ticker", "left").select(
        "ticker",
        "known_sector",
        predicted.alias("predicted_sector"),
        F.when(predicted.isNotNull(), F.expr("coalesce(share, 0D)")).alias(
            "confidence"
        ),
    )


def _compute_sector_votes(securities: DataFrame, voters: int) -> DataFrame:
    """Aggregate votes by return vector hash (``shape``) and sector (``vote``).

    ``weight`` sums the votes from neighbouring vectors, and ``twins`` counts labelled securities
    with the same vector. Identical vectors are deduplicated and vote together, so ties are never
    broken by ticker.
    """
    unique_vectors = materialize(
        securities.groupBy(F.col("shape").alias("ticker")).agg(
            F.expr("first(vector) AS vector"),
            F.expr("count(known_sector) > 0 AS is_labelled"),
        )
    )
    labelled = securities.filter("known_sector IS NOT NULL")
    label_counts = labelled.groupBy(
        "shape", F.col("known_sector").alias("vote")
    ).count()
    neighbour_votes = (
        find_nearest_neighbours(
            unique_vectors, unique_vectors.filter("is_labelled"), voters
        )
        .join(label_counts.withColumnRenamed("shape", "peer"), "peer")
        .selectExpr("ticker", "vote", "count * pow(greatest(similarity, 0), 3)", "0L")
    )
    return (
        label_counts.selectExpr("shape", "vote", "0D AS weight", "count AS twins")
        .union(neighbour_votes)
        .groupBy("shape", "vote")
        .agg(F.sum("weight").alias("weight"), F.sum("twins").alias("twins"))
    )


def _leave_one_out_mode(securities: DataFrame) -> Column:
    """Return the most frequent ``known_sector`` among the other rows, or null if there is none."""
    counts = securities.dropna(subset="known_sector").groupBy("known_sector").count()
    candidates = [
        F.struct(F.lit(0).alias("count"), F.lit(None).cast("string").alias("label"))
    ]
    for label, count in counts.orderBy(F.desc("count"), F.desc("known_sector")).take(2):
        other_count = count - F.col("known_sector").eqNullSafe(label).cast("int")
        candidates.append(
            F.struct(
                other_count.alias("count"),
                F.when(other_count > 0, label).alias("label"),
            )
        )
    return F.array_max(F.array(*candidates))["label"]
