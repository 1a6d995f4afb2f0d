"""Price-independent composition analytics: snapshot diffs and portfolio similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.analytics.book import get_latest_holdings, filter_valid_holdings
from tidebook.conventions import HOLDING_KEY, SNAPSHOT_KEY
from tidebook.operators.components import connected_components
from tidebook.operators.sets import DistinctSets, deduplicate_sets, find_similar_sets
from tidebook.operators.skew import salted_join
from tidebook.session import materialize


def diff_snapshots(holdings: DataFrame) -> DataFrame:
    """Return positions opened, closed, increased or reduced between consecutive snapshots."""
    valid_holdings = materialize(filter_valid_holdings(holdings))
    snapshot_window = Window.partitionBy("portfolio_name").orderBy("as_of_date")
    adjacent_dates = (
        valid_holdings.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumns(
            {
                "earlier": F.lag("as_of_date").over(snapshot_window),
                "later": F.lead("as_of_date").over(snapshot_window),
            }
        )
    )
    # Emit each holding twice: as the new quantity in this diff and the old quantity in the next.
    stack_expr = """stack(2, earlier, as_of_date, 0D, quantity, as_of_date, later, quantity, 0D)
        AS (previous_as_of_date, as_of_date, previous_quantity, quantity)"""
    return (
        salted_join(valid_holdings, adjacent_dates, SNAPSHOT_KEY, ["ticker"])
        .selectExpr("portfolio_name", "ticker", stack_expr)
        .filter("previous_as_of_date IS NOT NULL AND as_of_date IS NOT NULL")
        .groupBy(*HOLDING_KEY, "previous_as_of_date")
        .agg(
            F.expr("max(previous_quantity) previous_quantity"),
            F.expr("max(quantity) quantity"),
        )
        .filter("previous_quantity != quantity")
        .selectExpr(
            "*",
            """CASE WHEN previous_quantity = 0 THEN 'opened'
                    WHEN quantity = 0 THEN 'closed'
                    WHEN quantity > previous_quantity THEN 'increased'
                    ELSE 'reduced' END AS change""",
        )
    )


def _get_latest_ticker_sets(holdings: DataFrame) -> DistinctSets:
    return deduplicate_sets(get_latest_holdings(holdings), ["portfolio_name"], "ticker")


def find_overlapping_pairs(
    holdings: DataFrame, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Return all portfolio pairs whose latest snapshots meet the ticker overlap thresholds.

    The similarity search runs on deduplicated ticker sets. Portfolio names are joined back only
    to the matching pairs.
    """
    sets = _get_latest_ticker_sets(holdings)
    identical_pairs = sets.sets.filter(
        f"copies > 1 AND size >= {min_shared}"
    ).selectExpr("set_id", "set_id", "size", "size", "size", "1D")
    pairs = find_similar_sets(sets, min_shared, min_jaccard).union(identical_pairs)
    for side in "ab":
        names = sets.owners.selectExpr(
            f"set_id AS set_{side}", f"portfolio_name AS name_{side}"
        )
        pairs = salted_join(
            names, pairs, [f"set_{side}"], [f"name_{side}"], rows_per_salt=256
        )
    return pairs.filter("set_a != set_b OR name_a < name_b").selectExpr(
        "least(name_a, name_b) AS portfolio_a",
        "greatest(name_a, name_b) AS portfolio_b",
        "if(name_a < name_b, size_a, size_b) AS size_a",
        "if(name_a < name_b, size_b, size_a) AS size_b",
        "shared AS shared_tickers",
        "jaccard",
    )


def cluster_by_overlap(
    holdings: DataFrame, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Cluster portfolios into connected components of the holdings overlap graph.

    Each cluster (``family``) is identified by its minimum portfolio name. Portfolios with identical
    ticker sets share one node, so edges between them are counted without being materialized.
    """
    sets = _get_latest_ticker_sets(holdings)
    edges = materialize(
        find_similar_sets(sets, min_shared, min_jaccard).selectExpr(
            "stack(2, set_a, set_b, set_b, set_a) AS (set_id, neighbour)"
        )
    )
    portfolio_counts = sets.sets.selectExpr("set_id AS neighbour", "copies")
    neighbour_counts = (
        salted_join(edges, portfolio_counts, ["neighbour"], ["set_id"])
        .groupBy("set_id")
        .agg(F.expr("sum(copies) AS linked"))
    )
    components = connected_components(edges).toDF("set_id", "component")
    nodes = materialize(
        sets.sets.filter(f"size >= {min_shared}")
        .join(neighbour_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .selectExpr(
            "set_id",
            "copies",
            "first_owner.portfolio_name AS least_name",
            "coalesce(component, set_id) AS component",
            "coalesce(linked, 0) + copies - 1 AS links",
        )
    )
    clusters = nodes.groupBy("component").agg(
        F.expr("min(least_name) AS family"), F.expr("sum(copies) AS family_size")
    )
    members = salted_join(nodes, clusters, ["component"], ["set_id"])
    return salted_join(
        sets.owners, members, ["set_id"], ["portfolio_name"], "left"
    ).selectExpr(
        "portfolio_name",
        "coalesce(family, portfolio_name) AS family",
        "coalesce(family_size, 1) AS family_size",
        "coalesce(links, 0) AS links",
    )
