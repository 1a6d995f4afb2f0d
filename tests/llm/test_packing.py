"""Tests for bin packing against brute force, and for its invariants on skewed and edge-case data."""

import random
from collections import Counter, defaultdict

from tests.llm.corpus import (
    make_documents_table,
    write_table_dir,
    to_sorted_tuples,
    make_edge_case_documents,
)
from tidebook.llm.packing import pack_best_fit, pack_sequences
from tidebook.llm.queries import SEQUENCE_TOKENS, sequence_packing, token_counts

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def validate_bins(rows, capacity):
    bins = defaultdict(list)
    for row in rows:
        assert (row.bin_id is None) == (row.n_tokens == 0)
        bins[row.bin_id].append(row)
    bins.pop(None, None)
    for chunks in bins.values():
        used_tokens = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
            assert chunk.bin_offset == used_tokens
            used_tokens += chunk.n_tokens
        assert used_tokens <= capacity
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(values) == len(set(values))
    return bins


def test_assigns_each_item_to_tightest_compatible_bin():
    rng = random.Random(0)
    sizes = [rng.randint(1, 60) for _ in range(600)]
    sources = [1 << rng.choice([0, 0, 1, 2, 3, 4]) for _ in sizes]
    clusters = [1 << rng.randrange(30) for _ in sizes]
    bins = defaultdict(list)
    for item, (bin_id, offset) in enumerate(
        pack_best_fit(sizes, sources, clusters, 100)
    ):
        feasible_bins = [
            (-sum(sizes[other] for other in bin_items), candidate_id)
            for candidate_id, bin_items in bins.items()
            if sum(sizes[other] for other in [*bin_items, item]) <= 100
            and all(
                sources[i] != sources[item] and clusters[i] != clusters[item]
                for i in bin_items
            )
        ]
        assert (-offset, bin_id) == min(feasible_bins, default=(0, len(bins)))
        bins[bin_id].append(item)


def test_skewed_items_pack_tightly_and_independently_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.randint(1, 170), f"s{n % 20 if n % 3 else 'hot'}", n if n % 5 else -1)
        for n in range(3000)
    ]
    items_df = spark.createDataFrame(rows, ITEMS_SCHEMA)
    packed = pack_sequences(items_df, 128, shard_pieces=500).collect()
    assert sum(row[1] for row in rows) / (128 * len(validate_bins(packed, 128))) > 0.95
    packed_after_repartition = pack_sequences(
        items_df.repartition(7), 128, shard_pieces=500
    ).collect()
    assert sorted(packed) == sorted(packed_after_repartition)


def test_handles_oversized_empty_and_duplicate_items(spark):
    rows = [(1, 25, "a", 1), (2, 20, None, None), (3, None, "a", 3), (4, -1, "a", 4)]
    rows += [(None, 5, None, None)] * 5000
    packed = pack_sequences(spark.createDataFrame(rows, ITEMS_SCHEMA), 10).collect()
    assert len(validate_bins(packed, 10)) < 2510
    assert Counter((row.doc_id, row.start_token, row.n_tokens) for row in packed) == {
        **dict.fromkeys(
            [(1, 0, 10), (1, 10, 10), (1, 20, 5), (2, 0, 10), (2, 10, 10)], 1
        ),
        **{(3, 0, 0): 1, (4, 0, 0): 1, (None, 0, 5): 5000},
    }


def test_packs_each_token_of_edge_case_documents_exactly_once(spark, tmp_path):
    data_dir = write_table_dir(
        tmp_path, make_documents_table(make_edge_case_documents())
    )
    packed_df = sequence_packing(spark, data_dir)
    validate_bins(packed_df.collect(), SEQUENCE_TOKENS)
    packed_counts, expected_counts = (
        to_sorted_tuples(df.groupBy("doc_id").sum("n_tokens").collect())
        for df in (packed_df, token_counts(spark, data_dir))
    )
    assert packed_counts == expected_counts
