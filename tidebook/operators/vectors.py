"""Nearest-neighbour search and principal directions for tables of ``ticker`` and ``vector``."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidebook.functions.numbers import hash_bucket
from tidebook.operators.kernels import (
    top_k_in_cells,
    iter_chunks,
    top_k_per_row,
    to_lists,
    to_matrix,
)
from tidebook.operators.skew import BROADCAST_BYTES
from tidebook.session import get_parallelism, materialize

# Approximate row and byte limits per tile, applied separately to queries and targets.
TILE_ROWS = 32_768
TILE_BYTES = 64 * 2**20
# Within a tile, about this many queries are compared with this many targets at a time.
STEP_ROWS = 2048


def find_nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    probe_fraction: float = 0.125,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``place``, ``peer`` and ``similarity`` for each query's ``k`` nearest other targets.

    Vectors must have unit length; similarity is their exact dot product. The search is
    approximate and uses an inverted file (IVF) index: targets are assigned to k-means cells, and
    each query probes only the nearest ``probe_fraction`` of the cells plus ``k + 1`` more. Probing
    a fraction rather than a fixed number maintains recall as the market grows. Cells are packed
    into shards, with oversized cells split, and each query is sent once to every shard it probes.
    Both inputs should be materialised.
    """
    # Keep at most k + 1 targets per identical vector; any k + 1 match every query equally well.
    duplicate_window = Window.partitionBy(F.xxhash64("vector")).orderBy("ticker")
    targets = materialize(
        targets.select(
            "ticker", "vector", F.row_number().over(duplicate_window).alias("copy")
        )
        .filter(f"copy <= {k + 1}")
        .drop("copy")
    )
    centroids = _fit_centroids(targets)
    if centroids is None:
        return queries.limit(0).selectExpr(
            "ticker", "1 place", "ticker peer", "0D similarity"
        )

    tile_rows = max(min(tile_rows, TILE_BYTES // centroids[0].nbytes), 1)
    indexed_targets = materialize(_with_nearest_cell(targets, centroids))
    shard_map = _pack_cells(
        dict(indexed_targets.groupBy("cell").count().collect()), tile_rows
    )
    num_probes = k + 1 + math.ceil(probe_fraction * len(shard_map["cell"].unique()))
    routed_queries = _route_to_shards(queries, centroids, shard_map, num_probes)
    sharded_targets = indexed_targets.join(
        F.broadcast(indexed_targets.sparkSession.createDataFrame(shard_map)), "cell"
    )
    sharded_targets = sharded_targets.filter(
        F.col("piece") == hash_bucket(["ticker"], F.col("pieces"))
    )

    rank_window = Window.partitionBy("ticker").orderBy(F.desc("similarity"), "peer")
    return (
        _top_k_per_tile(
            routed_queries,
            sharded_targets,
            len(shard_map["shard"].unique()),
            k + 1,
            tile_rows,
        )
        .filter("ticker != peer")
        .select(
            "ticker",
            F.row_number().over(rank_window).alias("place"),
            "peer",
            "similarity",
        )
        .filter(F.col("place") <= k)
    )


def _pack_cells(cell_sizes: dict[int, int], tile_rows: int) -> pa.Table:
    """Assign each ``piece`` of a ``cell`` to a ``shard``, splitting cells above ``tile_rows``."""
    assignments, shard, shard_size = [], 0, 0.0
    for cell, size in sorted(cell_sizes.items()):
        num_pieces = math.ceil(size / tile_rows)
        for piece in range(num_pieces):
            if shard_size + size / num_pieces > tile_rows:
                shard, shard_size = shard + 1, 0.0
            shard_size += size / num_pieces
            assignments.append(
                {"cell": cell, "pieces": num_pieces, "piece": piece, "shard": shard}
            )
    return pa.Table.from_pylist(assignments)


def _top_k_per_tile(
    routed_queries: DataFrame,
    sharded_targets: DataFrame,
    num_shards: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches per tile (a target shard and a block of queries)."""
    tasks_per_shard = math.ceil(
        get_parallelism(routed_queries.sparkSession) / num_shards
    )
    min_blocks_sql = f"least({tasks_per_shard}, ceil(count(*) / {STEP_ROWS}))"
    num_blocks = F.expr(
        f"int(greatest(ceil(count(*) / {tile_rows}), {min_blocks_sql})) AS blocks"
    )
    blocks_per_shard = F.broadcast(
        materialize(routed_queries.groupBy("shard").agg(num_blocks))
    )

    def group_by_tile(df: DataFrame, block: Column, cell_column: str) -> GroupedData:
        tile_key = F.col("shard").alias("shard"), block.alias("block")
        tiled = df.join(blocks_per_shard, "shard").select(
            *tile_key, "ticker", "vector", cell_column
        )
        return tiled.groupBy("shard", "block")

    def search_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        query_indices = target_indices = np.empty(0, dtype=np.int64)
        similarity = np.empty(0)
        if queries.num_rows and targets.num_rows:
            targets = targets.sort_by("ticker")
            query_indices, target_indices, similarity = top_k_in_cells(
                queries, targets, k, STEP_ROWS**2
            )
        return pa.table(
            {
                "ticker": queries["ticker"].take(query_indices),
                "peer": targets["ticker"].take(target_indices),
                "similarity": similarity,
            }
        )

    return (
        group_by_tile(routed_queries, hash_bucket(["ticker"], F.col("blocks")), "cells")
        .cogroup(
            group_by_tile(
                sharded_targets, F.expr("explode(sequence(0, blocks - 1))"), "cell"
            )
        )
        .applyInArrow(search_tile, "ticker string, peer string, similarity double")
    )


def _fit_centroids(targets: DataFrame) -> np.ndarray | None:
    """Fit about sqrt(n) k-means centroids to all n targets, or return None if there are none.

    The number of centroids is capped by the broadcast limit. Cells then grow larger, but each
    query still probes the same fraction of them.
    """
    num_rows, dim = targets.selectExpr("count(*)", "max(size(vector))").first()
    if not num_rows:
        return None
    num_cells = min(math.isqrt(num_rows), BROADCAST_BYTES // (8 * dim))
    if num_cells < 2:
        return np.zeros((1, dim))
    model = KMeans(k=num_cells, initMode="random", maxIter=4, seed=0).fit(
        targets.select(array_to_vector(F.col("vector")).alias("features"))
    )
    centroids = np.array(model.clusterCenters())
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _with_nearest_cell(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cell`` whose centroid is most similar to each row's vector."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, STEP_ROWS):
            nearest = top_k_per_row(
                to_matrix(chunk["vector"]) @ broadcast_centroids.value.T, 1
            )
            yield chunk.append_column("cell", pa.array(nearest.ravel()))

    schema = "ticker string, vector array<double>, cell bigint"
    return df.select("ticker", "vector").mapInArrow(assign_cells, schema)


def _route_to_shards(
    queries: DataFrame, centroids: np.ndarray, shard_map: pa.Table, num_probes: int
) -> DataFrame:
    """Replicate each query per ``shard`` containing any of its ``num_probes`` nearest ``cells``."""
    cells, shards = (shard_map[name].to_numpy() for name in ("cell", "shard"))
    nonempty_cells, cell_indices = np.unique(cells, return_inverse=True)
    membership = np.zeros((shards.max() + 1, len(nonempty_cells)), dtype=bool)
    membership[shards, cell_indices] = True
    broadcast_index = queries.sparkSession.sparkContext.broadcast(
        (nonempty_cells, centroids[nonempty_cells], membership)
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ids, cell_centroids, shard_masks = broadcast_index.value
        for chunk in iter_chunks(batches, STEP_ROWS):
            nearest = top_k_per_row(
                to_matrix(chunk["vector"]) @ cell_centroids.T, num_probes
            )
            for shard, shard_mask in enumerate(shard_masks):
                probe_mask = shard_mask[nearest]
                offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
                probed_cells = pa.ListArray.from_arrays(
                    offsets, cell_ids[nearest[probe_mask]]
                )
                routed = chunk.append_column(
                    "shard", pa.array(np.full(chunk.num_rows, shard))
                )
                yield routed.append_column("cells", probed_cells).filter(
                    probe_mask.any(axis=1)
                )

    schema = "ticker string, vector array<double>, shard bigint, cells array<bigint>"
    return queries.select("ticker", "vector").mapInArrow(route_batches, schema)


def compute_principal_directions(
    df: DataFrame, dim: int, k: int, max_gram_bytes: int = BROADCAST_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest singular values of the vectors and their right singular vectors.

    The ``dim`` by ``dim`` Gram matrix is computed in one pass, and its size is independent of the
    row count. If it would exceed ``max_gram_bytes``, MLlib's distributed SVD is used instead.
    """
    vectors = df.select("vector")
    if 8 * dim**2 > max_gram_bytes:
        dense_vectors = vectors.select(array_to_vector(F.col("vector")).alias("vector"))
        svd = RowMatrix(MLUtils.convertVectorColumnsFromML(dense_vectors)).computeSVD(k)
        return svd.s.toArray(), svd.V.toArray().T

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            total += matrix.T @ matrix
        yield pa.record_batch({"line": np.arange(dim), "sums": to_lists(total)})

    def sum_partials(partials: pa.Table) -> pa.Table:
        total = to_matrix(partials["sums"]).sum(axis=0, keepdims=True)
        return pa.table({"line": partials["line"][:1], "sums": to_lists(total)})

    schema = "line bigint, sums array<double>"
    partials = vectors.coalesce(get_parallelism(df.sparkSession)).mapInArrow(
        compute_partial_gram, schema
    )
    gram = (
        partials.groupBy("line")
        .applyInArrow(sum_partials, schema)
        .toArrow()
        .sort_by("line")
    )
    eigenvalues, eigenvectors = np.linalg.eigh(to_matrix(gram["sums"]))
    return np.sqrt(np.maximum(eigenvalues[::-1][:k], 0)), eigenvectors.T[::-1][:k]


def project(df: DataFrame, directions: np.ndarray) -> DataFrame:
    """Project each ticker's vector onto a small set of directions, giving its ``coordinates``."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = to_lists(to_matrix(batch["vector"]) @ directions.T)
            yield pa.record_batch(
                {"ticker": batch["ticker"], "coordinates": coordinates}
            )

    schema = "ticker string, coordinates array<double>"
    return df.select("ticker", "vector").mapInArrow(project_batches, schema)
