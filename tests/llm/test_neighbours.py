"""Tests for nearest-neighbour search against brute-force k-NN."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import write_table_dir, add_conflicting_columns
from tidebook.llm.neighbours import build_index
from tidebook.llm.queries import nearest_neighbours
from tidebook.llm.router import partition_graph, fit_router, build_knn_graph


def brute_force_knn(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [int(n) for n in np.argsort(distances, kind="stable") if n != query_id][:k]


def make_blobs(n_samples):
    rng = np.random.default_rng(0)
    return 4 * rng.normal(size=(8, 16))[np.arange(n_samples) % 8] + rng.normal(
        size=(n_samples, 16)
    )


def test_partitions_are_balanced_and_colocate_neighbours():
    points = make_blobs(1600)
    graph = build_knn_graph(points, 10)
    labels = partition_graph(points, graph, 8)
    assert np.bincount(labels).tolist() == [200] * 8
    assert (labels[graph] == labels[:, None]).mean() > 0.9
    predicted_labels = fit_router(points[::2].copy(), 4).best_part(points)
    assert (predicted_labels[graph] == predicted_labels[:, None]).mean() > 0.8


def test_recall_on_sample_vectors(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    results = sorted(nearest_neighbours(spark, large_dir).collect())
    query_ids = range(0, len(vectors), 100)
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    exact_distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in results
    ]
    np.testing.assert_allclose(
        [row.score for row in results], exact_distances, rtol=1e-12
    )
    recall = np.mean(
        [row.vec_id in brute_force_knn(vectors, row.query_id) for row in results]
    )
    assert recall == results[0].recall >= 0.9


def test_held_out_recall_with_duplicate_vectors_and_small_tiles(spark):
    vectors = make_blobs(1500)
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(1500), "embedding": list(vectors)})
    )
    index = build_index(embeddings_df, sample_size=600, tile_rows=64)
    assert index.sizes.sum() == 1500
    n_probes, _ = index.calibrate(embeddings_df.where("vec_id % 10 = 1"), 10)
    assert n_probes < index.router.parts / 2
    results = (
        index.search(embeddings_df.where("vec_id % 5 = 0"), 10, n_probes)
        .toArrow()
        .to_pandas()
    )
    neighbours_by_query = (
        results.sort_values("rank").groupby("query_id").vec_id.agg(list)
    )
    assert len(results) == 3000
    assert (
        np.mean(
            [
                len({*ids} & {*brute_force_knn(vectors, q)})
                for q, ids in neighbours_by_query.items()
            ]
        )
        >= 9
    )
    assert neighbours_by_query[15] == [0, 3, 6, 9, 12, 18, 21, 24, 27, 30]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        *[(0, [1, 0])] * 2,
        *[
            (2, [1, 3]),
            (1, [1, -3]),
            (3, [5, 3]),
            (3, [9, 9]),
            (None, [1, 0]),
            (4, [1, 0, 0]),
        ],
        *[
            (100, None),
            (200, [0, 0]),
            (300, [1, None]),
            (400, [np.nan, 1]),
            (500, [-np.inf, 1]),
        ],
        (600, []),
    ]
    ids, vectors = zip(*rows)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    results = nearest_neighbours(
        spark, write_table_dir(tmp_path, add_conflicting_columns(table), "embeddings")
    )
    assert sorted(results.drop("recall").collect()) == [
        (0, 1, 1, 3),
        (0, 2, 2, 3),
        (0, 3, 3, 5),
    ]
