"""Tests for line deduplication against hand-computed results and its SQL definition."""

import random

from tests.compare import assert_same_rows, run_sql_definition
from tests.llm.corpus import (
    documents,
    make_documents_table,
    write_table_dir,
    to_sorted_tuples,
    make_edge_case_documents,
)
from tidebook.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from tidebook.llm.queries import line_dedup

EXAMPLE_DOCS = [
    (1, "shared line\nshared line\nnine char\nÉtude finale"),
    (
        2,
        "own line of two\n \tSHARED line\r\nshared line\nnine char\nétude finale\nShared Line\n",
    ),
    (3, "shared line"),
    (3, "shared line"),
    (None, "shared line\nonly here, without an id"),
    (4, None),
]


def test_keep_bitmaps_are_run_length_encoded(spark):
    bitmaps = (
        build_keep_bitmaps(documents(spark, EXAMPLE_DOCS))
        .select("doc_id", "keep_runs")
        .collect()
    )
    assert to_sorted_tuples(bitmaps) == [(2, [1, 2, 2, 1]), (3, [0, 1]), (None, [0, 1])]


def test_keeps_lines_only_in_first_document_and_preserves_other_columns(spark):
    docs = documents(spark, EXAMPLE_DOCS)
    deduplicated = drop_duplicate_lines(docs).toArrow()
    assert_same_rows(deduplicated.drop_columns("text"), docs.drop("text"))
    assert to_sorted_tuples(
        zip(deduplicated["doc_id"].to_pylist(), deduplicated["text"].to_pylist())
    ) == [
        EXAMPLE_DOCS[0],
        (2, "own line of two\nnine char\nétude finale\n"),
        (3, ""),
        (3, ""),
        (4, None),
        (None, "only here, without an id"),
    ]


def test_edge_cases_and_skewed_lines_match_sql(spark, tmp_path):
    rng = random.Random(0)
    line_pool = (
        [f"pooled line {n}" for n in range(400)]
        + ["the one hot line"] * 200
        + ["", "short"]
    )
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9)))) for n in range(500)
    ]
    rows.append(
        (700, "\n".join(f"the one hot line\nown line {n:06}" for n in range(40_000)))
    )
    data_dir = write_table_dir(
        tmp_path, make_documents_table(rows + EXAMPLE_DOCS + make_edge_case_documents())
    )
    assert_same_rows(
        line_dedup(spark, data_dir), run_sql_definition("line_dedup", data_dir)
    )


def test_sample_documents_match_sql(spark, small_dir):
    assert_same_rows(
        line_dedup(spark, small_dir), run_sql_definition("line_dedup", small_dir)
    )
