"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql_definition
from tests.llm.corpus import (
    documents,
    make_documents_table,
    write_table_dir,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
)
from tidebook.llm.components import find_component_roots
from tidebook.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tidebook.llm.queries import near_duplicates
from tidebook.llm.shingles import shingle_sets


def make_near_duplicates(count, seed):
    """Generate texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        prose(f"{seed} {n}", length).split()
        for n, length in enumerate((8, 25, 60, 120))
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 3)] = rng.choices(
                "uvwxyz", k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


def build_shingle_sets(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = text.split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    return shingles


def brute_force_groups(rows, width, threshold):
    shingles = build_shingle_sets(rows, width)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.75"), (2, "0.9")])
def test_groups_match_brute_force(spark, width, threshold):
    rows = make_near_duplicates(300, width)
    groups = near_duplicate_groups(documents(spark, rows), width, float(threshold))
    actual = sorted(groups.select("doc_id", "n_shingles", "component_id").collect())
    assert actual == brute_force_groups(rows, width, Fraction(threshold))


def test_pairs_and_link_counts_match_brute_force(spark):
    rows = make_near_duplicates(300, 1)
    shingles = build_shingle_sets(rows, 5)
    similarities = {
        (a, b): len(x & y) / len(x | y)
        for a, x in shingles.items()
        for b, y in shingles.items()
        if x
    }
    links = {
        (a, b)
        for (a, b), similarity in similarities.items()
        if a != b and similarity >= 0.75
    }
    class_ids = {
        a: min(b for b in shingles if a == b or similarities.get((a, b)) == 1)
        for a in shingles
    }

    members, pairs = jaccard_join(documents(spark, rows))
    assert sorted(members.drop("text_hash").collect()) == sorted(
        (a, len(shingles[a]), class_ids[a], sum((a, b) in links for b in shingles))
        for a in shingles
    )
    assert sorted(pairs.collect()) == sorted(
        {
            (class_ids[a], class_ids[b], similarities[a, b])
            for a, b in links
            if class_ids[a] < class_ids[b]
        }
    )


def test_join_handles_edge_cases_and_empty_input(spark):
    rows = [*make_edge_case_documents(), (1, prose("no id", 79))]
    members, pairs = jaccard_join(documents(spark, rows))
    assert pairs.collect() == [(1, None, 75 / 76)] and members.count() == len(rows)
    linked = members.filter("n_links > 0").select("doc_id", "n_links").collect()
    assert to_sorted_tuples(linked) == to_sorted_tuples(
        [(1, 1), (None, 1), (903, 1), (903, 1)]
    )
    assert all(df.isEmpty() for df in jaccard_join(documents(spark, [])))


def test_edge_cases_borderline_pairs_and_large_groups_match_sql(spark, tmp_path):
    rows = make_edge_case_documents() + [
        *[
            (1, "a b c d e f g h"),
            (2, "A  b\tc d e f G"),
            (3, "j k l m n o p"),
            (4, "j k l m n o"),
        ],
        *[
            (5, "few words"),
            (6, "FEW\nwords"),
            (7, "few words more"),
            (8, "É"),
            (9, "é"),
        ],
        *[(10, prose("no id")), (11, make_edge_case_documents()[-1][1][:-40_000])],
        *[(1000 + n, prose("hot", 30)) for n in range(150)],
        *[(2000 + n, f"{prose('hot', 30)} tail{n}") for n in range(150)],
    ]
    data_dir = write_table_dir(tmp_path, make_documents_table(rows))
    assert_same_rows(
        near_duplicates(spark, data_dir),
        run_sql_definition("near_duplicates", data_dir),
    )


def test_hot_key_is_spread_across_partitions_and_keeps_link_counts(spark):
    n_copies, text = 50_000, prose("hot", 20)
    duplicates_df = spark.range(n_copies, numPartitions=4).select(
        F.lit(None).cast("long"), F.lit(text)
    )
    other_rows = [(1, f"{text} tail"), (2, prose(2, 20))]
    docs = spark.createDataFrame(other_rows, "doc_id long, text string").union(
        duplicates_df
    )

    partition_counts = (
        shingle_sets(docs, 5, Fraction(3, 4)).groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < n_copies / 2
    members = jaccard_join(docs).members.groupBy(
        "doc_id", "n_shingles", "class_id", "n_links"
    )
    assert to_sorted_tuples(members.count().collect()) == [
        (1, 17, 1, n_copies, 1),
        (2, 16, 2, 0, 1),
        (None, 16, None, n_copies, n_copies),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    expected_rows = [
        (1, prose(1)),
        (1, prose(2)),
        (None, prose(3)),
        (4, None),
        (5, None),
        (6, prose(6)),
    ]
    duplicate_rows = [
        (7, prose(1, 78)),
        (None, prose(2)),
        (None, prose(3)),
        (6, prose(6)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(deduplicated_df, make_documents_table(expected_rows))


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((leaf, 999) for leaf in range(100, 400))]
    roots = find_component_roots(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]
    assert to_sorted_tuples(roots) == to_sorted_tuples(expected)
