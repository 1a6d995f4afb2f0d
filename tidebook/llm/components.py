"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` is a two-column edge list and is read twice. In each iteration, a node's parent is
    its smallest neighbour; the edge to the parent is redirected to the grandparent, and every other
    edge to the parents of its endpoints. Duplicate clusters are nearly star graphs, which converge
    in two or three iterations regardless of size, while a chain takes O(log n). All joins read
    materialized tables, so adaptive query execution can split the skewed partition of a hub node.
    """
    edges = links.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges = materialize(
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS one",
                "coalesce(above, root) AS other",
                "root != parent OR above IS NOT NULL AS moved",
            )
            .filter("one != other")
            .selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS root", "moved"
            )
            .distinct()
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
