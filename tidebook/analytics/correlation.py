"""Pairwise return correlations for securities held in the same portfolio.

Only pairs that are held together are computed. Identical snapshots are deduplicated and the rest
are hash-partitioned into tiles, with large snapshots first split into pairs of ticker blocks.
Each ticker pair is computed in exactly one tile. A return series is shuffled once per tile that
contains its ticker, so replication scales with the holdings, not the pair count or market size.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.analytics.book import filter_valid_holdings
from tidebook.analytics.market import Market
from tidebook.conventions import (
    SNAPSHOT_KEY,
    TRADING_DAYS_PER_QUARTER,
    TRADING_DAYS_PER_YEAR,
)
from tidebook.functions.numbers import hash_bucket
from tidebook.operators.calendar import pad_curve
from tidebook.operators.kernels import compute_paired_moments, to_matrix
from tidebook.operators.sets import deduplicate_sets
from tidebook.operators.skew import salted_join
from tidebook.session import run_concurrently, get_parallelism, materialize

TICKERS_PER_BLOCK = 256
TICKERS_PER_TILE = 4096
PAIRS_PER_TASK = 8_000_000

_PAIRS_PER_BATCH = 256
_MOMENT_COLUMNS = ["common_days", "squares_a", "squares_b", "products"]


def pair_correlations(
    market: Market,
    holdings: DataFrame,
    min_days: int = TRADING_DAYS_PER_QUARTER,
    tickers_per_block: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Compute correlation and covariance over common days for tickers that share a snapshot."""
    return_series, valid_holdings = run_concurrently(
        market.spark,
        lambda: _return_series(market, min_days),
        lambda: materialize(filter_valid_holdings(holdings)),
    )
    eligible_holdings = salted_join(
        valid_holdings,
        return_series.select("ticker"),
        ["ticker"],
        SNAPSHOT_KEY,
        "left_semi",
    )
    pairs, tile_tickers = _assign_pairs_to_tiles(eligible_holdings, tickers_per_block)
    return (
        _with_moments(pairs, tile_tickers.join(return_series, "ticker"))
        .filter(F.col("common_days") >= min_days)
        .selectExpr(
            "a AS ticker_a",
            "b AS ticker_b",
            "snapshots",
            "int(common_days) AS common_days",
            """if(sqrt(least(squares_a, squares_b) / (common_days - 1)) >= 1e-12,
                  products / sqrt(squares_a * squares_b), NULL) AS correlation""",
            f"products / (common_days - 1) * {TRADING_DAYS_PER_YEAR} AS covariance_ann",
        )
    )


def _return_series(market: Market, min_days: int) -> DataFrame:
    """Build a ``returns`` array by trading day for tickers with at least ``min_days`` returns."""
    packed = market.calendar.pack(
        market.returns, "daily_return", F.expr("count(*) AS days")
    )
    eligible_series = packed.filter(F.col("days") >= min_days)
    return materialize(eligible_series.select("ticker", pad_curve().alias("returns")))


def _assign_pairs_to_tiles(
    holdings: DataFrame, tickers_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return pairs (``a``, ``b``) with their snapshot count and tile, and each tile's tickers."""
    ticker_sets = deduplicate_sets(holdings, SNAPSHOT_KEY, "ticker")
    num_blocks_expr = f"ceil(size / {tickers_per_block})"
    ticker_blocks = materialize(
        ticker_sets.items.filter("size > 1")
        .groupBy("set_id", "copies", hash_bucket(["item"], F.expr(num_blocks_expr)))
        .agg(F.collect_list("item"))
    )
    estimated_pairs, replicated_ticker_count = ticker_sets.sets.selectExpr(
        "nvl(sum(pow(size, 2) / 2), 0)", f"nvl(sum(size * {num_blocks_expr}), 0)"
    ).first()
    num_partitions = max(
        get_parallelism(holdings.sparkSession),
        math.ceil(estimated_pairs / PAIRS_PER_TASK),
    )
    num_tiles = max(
        num_partitions, math.ceil(replicated_ticker_count / TICKERS_PER_TILE)
    )

    left = ticker_blocks.toDF("set_id", "copies", "block_a", "list_a")
    right = ticker_blocks.drop("copies").toDF("set_id", "block_b", "list_b")
    block_pair_key = ["set_id", "block_a", "block_b"]
    block_pairs = (
        salted_join(left, right, ["set_id"], ["block_a"], rows_per_salt=64)
        .filter("block_a <= block_b")
        .repartition(num_partitions, *block_pair_key)
        .withColumn("tile", hash_bucket(block_pair_key, num_tiles))
    )
    pairs = (
        block_pairs.selectExpr("*", "explode(list_a) AS x")
        .selectExpr("*", "explode(list_b) AS y")
        .filter("block_a < block_b OR x < y")
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .agg(F.sum("copies").alias("snapshots"), F.min("tile").alias("tile"))
    )
    tile_tickers = block_pairs.selectExpr(
        "tile AS home", "explode(array_union(list_a, list_b)) AS ticker"
    )
    return pairs, tile_tickers.distinct()


def _with_moments(pairs: DataFrame, return_series: DataFrame) -> DataFrame:
    """Add each pair's common days, sums of squares and cross product, one tile at a time."""

    def compute_tile_moments(tile_pairs: pa.Table, tile_series: pa.Table) -> pa.Table:
        pair_columns = {name: tile_pairs[name] for name in ("a", "b", "snapshots")}
        if not tile_pairs.num_rows:
            return pa.table(pair_columns | dict.fromkeys(_MOMENT_COLUMNS, np.empty(0)))
        returns = to_matrix(tile_series["returns"])
        idx_a, idx_b = (
            pc.index_in(tile_pairs[side], tile_series["ticker"]).to_numpy()
            for side in "ab"
        )
        batches = (
            slice(i, i + _PAIRS_PER_BATCH)
            for i in range(0, len(idx_a), _PAIRS_PER_BATCH)
        )
        moments = np.vstack(
            [
                compute_paired_moments(returns[idx_a[batch]], returns[idx_b[batch]])
                for batch in batches
            ]
        )
        return pa.table(
            pair_columns | dict(zip(_MOMENT_COLUMNS, moments.T, strict=True))
        )

    moments_schema = ", ".join(f"{name} double" for name in _MOMENT_COLUMNS)
    return (
        pairs.groupBy("tile")
        .cogroup(return_series.groupBy("home"))
        .applyInArrow(
            compute_tile_moments,
            f"a string, b string, snapshots bigint, {moments_schema}",
        )
    )
