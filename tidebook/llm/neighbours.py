"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

Each vector is assigned to its most probable partition. A query probes several of its most probable
partitions, and their vectors are reranked by exact distance. To handle skew, each partition's
queries and vectors are split into tiles of bounded size, so a partition that holds a third of all
vectors or queries is spread over many tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.batches import (
    limit_arrow_batch_size,
    pack_list_array,
    unpack_list_array,
    lengths_to_offsets,
)
from tidebook.llm.frames import deterministic_sample, materialize
from tidebook.llm.router import Router, fit_router

_SAMPLES_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class PartitionIndex:
    """An index of materialised ``vec_id``, ``embedding`` and ``part`` rows, with partition sizes.

    Queries need ``vec_id`` and ``embedding``, and are filtered and deduplicated as in
    ``build_index``.
    """

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    tile_rows: int

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact distance in double precision, and ties go to the smaller id. A
        query's own id is excluded. Each query searches ``probes`` partitions, or more if those
        hold too few vectors.
        """
        return self._search(self._usable(queries), k, probes).drop("part")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 200
    ) -> tuple[int, float]:
        """Return the minimum probe count that reaches ``recall``, and its measured recall.

        Ground truth comes from a brute-force search of all rows for at most ``max_queries`` queries.
        """
        sample = materialize(deterministic_sample(self._usable(queries), max_queries))
        ground_truth = (
            self._search(sample, k, self.router.parts)
            .select("query_id", "part")
            .collect()
        )
        if not ground_truth:
            return 1, 1.0
        query_table = sample.toArrow()
        probe_ranks = (
            self.router.ranked_parts(_to_matrix(query_table["embedding"])).argsort(
                axis=1
            )
            + 1
        )
        ranks_by_query = dict(zip(query_table["vec_id"].to_pylist(), probe_ranks))
        required_probes = np.array(
            [ranks_by_query[query_id][part] for query_id, part in ground_truth]
        )
        probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
        return probes, float(np.mean(required_probes <= probes))

    def _usable(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(
            _filter_valid_vectors(queries), len(self.router.weights)
        )

    def _search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        partitions = _route_to_partitions(self.router, self.sizes, k, probes)
        routed_queries = materialize(queries.withColumn("parts", partitions)).select(
            "vec_id", "embedding", F.explode("parts").alias("part")
        )
        n_shards = self._tiles(self.sizes)
        n_blocks = self._tiles(_get_partition_sizes(routed_queries, self.router.parts))
        tile_key = ("part", "shard", "block")
        tiled_queries = routed_queries.withColumn(
            "block", _hash_to_tile(n_blocks)
        ).withColumn("shard", _explode_tiles(n_shards))
        tiled_vectors = self.rows.withColumn(
            "shard", _hash_to_tile(n_shards)
        ).withColumn("block", _explode_tiles(n_blocks))
        candidates = tiled_queries.groupBy(*tile_key).cogroup(
            tiled_vectors.groupBy(*tile_key)
        )
        candidates = candidates.applyInArrow(
            lambda left, right: _rerank(left, right, k),
            "query_id long, vec_id long, score double, part long",
        )
        window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        rank = F.row_number().over(window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score", "part").filter(
            F.col("rank") <= k
        )

    def _tiles(self, sizes: np.ndarray) -> Column:
        """Return the number of tiles in each row's partition."""
        tile_counts = np.ceil(sizes / self.tile_rows).clip(min=1).astype(int)
        return F.expr(f"array({', '.join(map(str, tile_counts))})[part]")


def build_index(
    vectors: DataFrame, sample_size: int = 12_000, tile_rows: int = 4096, seed: int = 0
) -> PartitionIndex:
    """Learn partitions from up to ``sample_size`` hash-sampled vectors and assign each vector to one.

    The partition count is about half the square root of the row count, limited by the sample size.
    A row is excluded if its ``vec_id`` is null, or its ``embedding`` is null, all zeros, not of the
    most common dimension, or has a null or non-finite component. Duplicate ids keep the smallest
    vector. Other columns are ignored. Searching an empty index returns no rows.
    """
    valid_vectors = _filter_valid_vectors(limit_arrow_batch_size(vectors))
    dim_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    deduplicated = materialize(_deduplicate_by_id(valid_vectors, dim))
    values, _ = unpack_list_array(
        deterministic_sample(deduplicated, sample_size).toArrow()["embedding"]
    )
    sample = values.astype(float).reshape(-1, dim)
    n_partitions = max(
        min(math.isqrt(n_rows) // 2, len(sample) // _SAMPLES_PER_PARTITION), 1
    )
    router = fit_router(sample, n_partitions, seed)

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.best_part(_to_matrix(embeddings)), pa.int32())

    rows = materialize(deduplicated.withColumn("part", assign_partition("embedding")))
    return PartitionIndex(
        router, rows, _get_partition_sizes(rows, n_partitions), tile_rows
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _deduplicate_by_id(vectors: DataFrame, dim: int) -> DataFrame:
    matching_vectors = vectors.filter(F.size("embedding") == dim)
    return matching_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_list_array(embeddings)[0].astype(float).reshape(len(embeddings), -1)


def _get_partition_sizes(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(part, 0) for part in range(n_partitions)])


def _hash_to_tile(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_tiles).cast("int")


def _explode_tiles(n_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_tiles - 1))


def _route_to_partitions(
    router: Router, sizes: np.ndarray, k: int, probes: int
) -> Column:
    """Return the partitions to probe for each query."""

    @F.arrow_udf("array<int>")
    def select_partitions(embeddings: pa.Array) -> pa.Array:
        ranked = router.ranked_parts(_to_matrix(embeddings)).astype(np.int32)
        preceding_rows = sizes[ranked].cumsum(axis=1) - sizes[ranked]
        probe_mask = (np.arange(router.parts) < probes) | (preceding_rows <= k)
        return pack_list_array(
            ranked[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        )

    return select_partitions("embedding")


def _rerank(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours within one tile.

    A matrix product shortlists every candidate that could be in the top ``k`` given rounding error.
    Only those distances are recomputed by subtraction, which stays accurate for nearly equal vectors.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(candidates):
        ids = candidates["vec_id"].to_numpy()
        vectors = _to_matrix(candidates["embedding"])
        sq_norms = (vectors**2).sum(axis=1)
        tolerance = 4 * (vectors.shape[1] + 2) * np.finfo(float).eps
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            query_ids = batch["vec_id"].to_numpy()
            query_vectors = _to_matrix(batch["embedding"])
            sq_norm_sums = sq_norms + (query_vectors**2).sum(axis=1)[:, None]
            sq_distances = sq_norm_sums - 2 * query_vectors @ vectors.T
            error_bounds = tolerance * sq_norm_sums
            not_self = query_ids[:, None] != ids
            kth = min(k, len(ids)) - 1
            thresholds = np.partition(
                np.where(not_self, sq_distances + error_bounds, np.inf), kth
            )[:, [kth]]
            for query_id, query, shortlist in zip(
                query_ids,
                query_vectors,
                not_self & (sq_distances - error_bounds <= thresholds),
            ):
                distances = np.sqrt(((vectors[shortlist] - query) ** 2).sum(axis=1))
                top_k = np.lexsort((ids[shortlist], distances))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[shortlist][top_k],
                        distances[top_k],
                    )
                )
    columns = [np.concatenate(column) for column in zip(*results)]
    partition_ids = np.full(
        len(columns[0]), candidates["part"][0].as_py() if len(candidates) else 0
    )
    return pa.table([*columns, partition_ids], ["query_id", "vec_id", "score", "part"])
