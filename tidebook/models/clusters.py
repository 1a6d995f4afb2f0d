"""K-means clustering of securities by volatility, beta and drawdown."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.conventions import EPSILON, PRICE_KEY
from tidebook.functions.numbers import array_sum
from tidebook.operators.winners import deduplicate_by_max
from tidebook.session import run_concurrently, materialize

_RISK_METRICS = ["vol_63d_ann", "beta_63d", "max_drawdown_to_date"]
_FEATURES = ["ln(vol_63d_ann)", "beta_63d", "max_drawdown_to_date"]


def cluster_by_risk(
    risk: DataFrame, num_clusters: int = 5, num_restarts: int = 6
) -> DataFrame:
    """Cluster each security's latest complete row of ``security_risk`` with k-means.

    Volatility is log-transformed and all features are standardised. Outliers can easily trap a
    single run in a poor local optimum, so the lowest-cost model of ``num_restarts`` runs is used.
    ``distance`` is the Euclidean distance to the centroid of the security's cluster.
    """
    complete = risk.filter(f"beta_63d IS NOT NULL AND vol_63d_ann > {EPSILON}")
    latest = deduplicate_by_max(
        complete.select(*PRICE_KEY, *_RISK_METRICS), ["ticker"], ["trade_date"]
    )
    latest = materialize(
        latest.hint("rebalance", "ticker").sortWithinPartitions("ticker")
    )

    num_tickers, *feature_stats = latest.selectExpr(
        "count(*)", *(f"struct(avg({x}), stddev_pop({x}))" for x in _FEATURES)
    ).first()
    standardised = [
        (F.expr(feature) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    points = latest.withColumn("point", F.array(*standardised))

    clustered = points.withColumn("cluster", F.lit(0))
    if min(num_tickers, num_clusters) > 1:
        points = points.withColumn("features", array_to_vector(F.col("point")))
        estimators = [
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=100,
                tol=0.01,
                predictionCol="cluster",
            )
            for seed in range(num_restarts)
        ]
        models = run_concurrently(
            risk.sparkSession, *(partial(est.fit, points) for est in estimators)
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    means = F.array(*(F.avg(F.col("point")[i]) for i in range(len(_FEATURES))))
    centroids = clustered.groupBy("cluster").agg(means.alias("centre"))
    squared_diffs = F.expr("zip_with(point, centre, (x, c) -> pow(x - c, 2))")
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "ticker",
        *_RISK_METRICS,
        "cluster",
        F.sqrt(array_sum(squared_diffs)).alias("distance"),
    )
