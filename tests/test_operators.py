"""Tests that compare distributed operators with reference implementations on skewed data."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import collect_as_set
from tidebook.operators.components import connected_components
from tidebook.operators.kernels import solve_simplex_least_squares
from tidebook.operators.ranking import exact_median, number_rows, with_rank_counts
from tidebook.operators.sets import deduplicate_sets, find_similar_sets
from tidebook.operators.skew import broadcast_if_small, salted_join
from tidebook.operators.vectors import (
    find_nearest_neighbours,
    compute_principal_directions,
)


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 401) AS key",
        "double(if(id % 3 = 0, 7, id * id % 97)) value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    right = spark.range(60).selectExpr("id % 40 AS key", "id AS label")
    salted = salted_join(skewed, right, ["key"], ["id"], how, rows_per_salt=50)
    assert_same_rows(salted, skewed.join(right, "key", how))


def test_broadcast_hint_is_added_only_within_size_limit(skewed):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(skewed))
    assert not has_broadcast_hint(broadcast_if_small(skewed, limit=1000))


def test_rows_are_numbered_in_code_point_order_across_partitions(spark):
    names = ["", "Z", "a", "é", "Ｖ", "😀", *(f"name {i}" for i in range(3000))]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    numbered = number_rows(df, ["name"], "id", after=10)
    assert numbered.rdd.getNumPartitions() > 1
    assert collect_as_set(numbered, "id", "name") == set(enumerate(sorted(names), 11))


def test_rank_counts_match_window_ranks(skewed):
    expected = skewed.selectExpr(
        "id",
        "count(*) OVER (PARTITION BY key) AS peers",
        "rank() OVER (PARTITION BY key ORDER BY value) - 1L AS lower",
        "rank() OVER (PARTITION BY key ORDER BY value DESC) - 1L AS higher",
    )
    actual = with_rank_counts(skewed, ["key"], "value", ["id"])
    assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize("accuracy", [10, 5000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(3)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)] for size in [*range(1, 30), 4000]
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key int, value double").repartition(5)
    medians = exact_median(df, ["key"], "value", "median", accuracy)
    assert dict(medians.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(300), range(1000, 1200), range(5000, 5002)]
    edges = [
        *itertools.pairwise(groups[0]),
        *((1000, n) for n in groups[1][1:]),
        (5000, 5001),
    ]
    symmetric_edges = spark.createDataFrame(
        edges + [(b, a) for a, b in edges], "a int, b int"
    )
    actual = (
        connected_components(symmetric_edges)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in actual.collect()) == [
        list(g) for g in groups
    ]


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard", "items_per_task"),
    [(3, 0.5, 100), (1, 0.2, 100), (2, 0.8, 100), (3, 0.5, 5)],
)
def test_similar_sets_match_brute_force(
    spark, monkeypatch, min_shared, min_jaccard, items_per_task
):
    monkeypatch.setattr("tidebook.operators.sets.ITEMS_PER_TASK", items_per_task)
    rng = random.Random(5)
    weights = [1 / rank for rank in range(1, 26)]
    sizes = (rng.randint(1, 14) for _ in range(250))
    item_sets = [frozenset(rng.choices(range(25), weights, k=size)) for size in sizes]
    rows = [(owner, item) for owner, items in enumerate(item_sets) for item in items]
    sets = deduplicate_sets(
        spark.createDataFrame(rows, "owner int, item int"), ["owner"], "item"
    )
    sets_by_id = {
        set_id: item_sets[owner]
        for owner, set_id in collect_as_set(sets.owners, "owner", "set_id")
    }
    assert len(sets_by_id) == len(set(item_sets))

    pairs = collect_as_set(
        find_similar_sets(sets, min_shared, min_jaccard), "set_a", "set_b", "shared"
    )
    assert {
        (frozenset([sets_by_id[a], sets_by_id[b]]), shared) for a, b, shared in pairs
    } == {
        (frozenset([a, b]), len(a & b))
        for a, b in itertools.combinations(set(item_sets), 2)
        if len(a & b) >= min_shared and len(a & b) / len(a | b) >= min_jaccard
    }


def make_vector_df(spark, matrix):
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(matrix)]
    return spark.createDataFrame(rows, "ticker string, vector array<double>")


def test_nearest_neighbours_with_small_tiles_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6, 40)).repeat(100, axis=0) + rng.normal(size=(600, 40))
    matrix[:200] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = make_vector_df(spark, matrix)
    actual = find_nearest_neighbours(vectors, vectors, 5, tile_rows=16).collect()

    expected = matrix @ matrix.T
    np.fill_diagonal(expected, -9)
    assert len({(row.ticker, row.peer) for row in actual}) == 600 * 5
    assert all(
        abs(r.similarity - expected[int(r.ticker), int(r.peer)]) < 1e-9 for r in actual
    )
    assert (
        np.mean([row.similarity for row in actual])
        > np.sort(expected)[:, -5:].mean() - 0.01
    )


@pytest.mark.parametrize("gram_bytes", [0, 2**20])
def test_principal_directions_match_svd(spark, gram_bytes):
    matrix = np.random.default_rng(2).normal(size=(50, 12))
    values, directions = compute_principal_directions(
        make_vector_df(spark, matrix), 12, 3, gram_bytes
    )
    _, expected_values, expected_directions = np.linalg.svd(matrix)
    np.testing.assert_allclose(values, expected_values[:3])
    np.testing.assert_allclose(abs(directions), abs(expected_directions[:3]), atol=1e-8)


@pytest.mark.parametrize("seed", range(30))
def test_simplex_least_squares_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0, 0.01, (70, 1)) + rng.normal(0, 0.004, (70, 9))
    returns[:, 8] = returns[:, 7]
    returns[seed, 0] += 9
    target = returns[:, 1:] @ rng.dirichlet(np.full(8, 0.3)) + rng.normal(
        0, seed / 1e4, 70
    )
    errors = returns - target[:, None]
    weights = solve_simplex_least_squares(errors)
    residual = errors @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (errors.T @ residual).min() >= residual @ residual - 1e-10
