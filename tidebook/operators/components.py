"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by a member node.

    ``edges`` must have two columns and list each edge in both directions. Each iteration maps
    every node to the lowest-hash node among itself and its neighbours. The graph shrinks by a
    constant factor each time, so even a long chain takes only O(log n) iterations. Both sides of
    every join read from checkpoints, which lets adaptive query execution (AQE) split partitions
    skewed by high-degree nodes.
    """
    edges = edges.toDF("node", "neighbour")
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        hashed_endpoints = ", ".join(
            f"struct(xxhash64({len(mappings)}, {col}) AS draw, {col} AS id)"
            for col in edges.columns
        )
        mapping = materialize(
            edges.groupBy("node").agg(
                F.expr(f"min(least({hashed_endpoints})).id AS component")
            )
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping, "node")
            .join(mapping.toDF("neighbour", "other"), "neighbour")
            .filter("component != other")
            .selectExpr("component AS node", "other AS neighbour")
            .distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels
