"""Exact similarity search over sets that are stored as one row per item."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.operators.ranking import with_rank_counts
from tidebook.operators.skew import salted_join
from tidebook.session import run_concurrently, materialize

# Sets larger than this are ranked across multiple tasks instead of in a single window partition.
ITEMS_PER_TASK = 100_000

# Tolerance so that floating-point error cannot reject a pair that exactly meets a bound.
_EPSILON = 1e-9


@dataclass(frozen=True)
class DistinctSets:
    """Deduplicated sets with their owners and items.

    ``owners`` maps each owner to its ``set_id``. ``sets`` has each set's ``size``, ``copies`` and
    ``first_owner``. ``items`` has one row per set and ``item``, with ``size`` and ``copies``.
    """

    owners: DataFrame
    sets: DataFrame
    items: DataFrame


def deduplicate_sets(
    df: DataFrame, owner_cols: list[str], item_col: str
) -> DistinctSets:
    """Deduplicate identical sets across owners. ``df`` must have one row per owner and item.

    ``set_id`` is a 128-bit digest built by XORing item hashes, so no set is ever collected.
    """
    df = materialize(df.selectExpr(*owner_cols, f"{item_col} AS item"))
    hash_exprs = ", ".join(f"hex(bit_xor(xxhash64({seed}, item)))" for seed in (1, 2))
    owners = materialize(
        df.groupBy(*owner_cols).agg(
            F.expr(f"concat_ws('-', {hash_exprs}) AS set_id"),
            F.expr("int(count(*)) AS size"),
        )
    )
    sets = owners.groupBy("set_id", "size").agg(
        F.expr("count(*) AS copies"), F.min(F.struct(*owner_cols)).alias("first_owner")
    )
    representatives = sets.select("first_owner.*", "set_id", "size", "copies")
    items = salted_join(df, representatives, owner_cols, ["item"]).drop(*owner_cols)
    materialized = run_concurrently(
        df.sparkSession, lambda: materialize(sets), lambda: materialize(items)
    )
    return DistinctSets(owners, *materialized)


def find_similar_sets(
    sets: DistinctSets, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Find all pairs of distinct sets that meet the ``min_shared`` and ``min_jaccard`` thresholds.

    Candidates are generated by prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008):
    with items sorted by ascending frequency, similar sets must share an item in their prefixes.
    Frequent items sort last, so they rarely generate candidates. There are no false negatives.
    """
    if min_shared < 1 or not 0 <= min_jaccard <= 1:
        raise ValueError(
            "min_shared must be at least 1 and min_jaccard between 0 and 1"
        )
    items = _with_overlap_bound(sets)

    def min_overlap_expr(size_a: str, size_b: str) -> str:
        overlap_ratio = min_jaccard / (1 + min_jaccard)
        return f"greatest({min_shared}, {overlap_ratio}D * ({size_a} + {size_b}) - {_EPSILON})"

    index_prefixes = items.filter(f"reach >= {min_overlap_expr('size', 'size')}")
    probe_prefixes = items.filter(
        f"reach >= {min_overlap_expr('size', f'{min_jaccard}D * size')}"
    )
    pair_cols = ["set_a", "set_b", "size_a", "size_b"]
    candidates = materialize(
        salted_join(
            probe_prefixes.toDF("item", "set_b", "size_b", "reach_b"),
            index_prefixes.toDF("item", "set_a", "size_a", "reach_a"),
            ["item"],
            ["set_b"],
            rows_per_salt=1024,
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(f"least(reach_a, reach_b) >= {min_overlap_expr('size_a', 'size_b')}")
        .select(*pair_cols)
        .distinct()
    )
    members = items.select("item", "set_id")
    return (
        salted_join(candidates, members.toDF("item", "set_a"), ["set_a"], ["set_b"])
        .join(members.toDF("item", "set_b"), ["item", "set_b"])
        .groupBy(*pair_cols)
        .agg(F.expr("int(count(*)) AS shared"))
        .withColumn("jaccard", F.expr("shared / (size_a + size_b - shared)"))
        .filter(f"shared >= {min_shared} AND jaccard >= {min_jaccard}D")
    )


def _with_overlap_bound(sets: DistinctSets) -> DataFrame:
    """Rank the items that occur in multiple sets by descending frequency within each set.

    The rank, ``reach``, is an upper bound on the overlap with another set when this item is the
    rarest one they share.
    """
    shared_items = sets.items.groupBy("item").count().filter("count > 1")
    items = salted_join(sets.items, shared_items, ["item"], ["set_id"])
    items = items.withColumn("commonness", F.struct("count", "item"))
    if sets.sets.filter(f"size > {ITEMS_PER_TASK}").isEmpty():
        frequency_window = Window.partitionBy("set_id").orderBy(F.desc("commonness"))
        overlap_bound = F.row_number().over(frequency_window)
    else:
        items = with_rank_counts(items, ["set_id"], "commonness", ["item"])
        overlap_bound = F.col("higher") + 1
    return materialize(
        items.select("item", "set_id", "size", overlap_bound.alias("reach"))
    )
