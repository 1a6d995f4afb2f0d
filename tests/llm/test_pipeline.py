"""Tests for each pipeline stage and for properties shared by the corpus queries."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_documents_table,
    write_table_dir,
    make_edge_case_documents,
    prose,
)
from tidebook.llm import queries
from tidebook.llm.frames import materialize

NATIVE_QUERIES = [queries.license_scan, queries.line_dedup]
ROW_WISE_QUERIES = [
    queries.token_counts,
    queries.html_extraction,
    queries.piece_encoding,
    queries.secret_scan,
]
OTHER_QUERIES = [
    queries.quality_rules,
    queries.nearest_neighbours,
    queries.sequence_packing,
    queries.near_duplicates,
    corpus_pipeline.run,
]

# The credential and the low-quality text are synthetic test data.
SECRET = 'token = "5be1c0ffee42d00d7a3b9e8f6c1d2a4b0c9e7f31"'
SYNTHETIC_DOCS = [
    (1, prose("junk").replace(" ", "$$$ ") + "\nA line that the junk has first."),
    (2, prose(2) + "\nA line that the junk has first."),
    (3, prose(3) + "\nA line that the junk has first."),
    (4, prose(2) + " more"),
    (5, f"{prose(5)} {SECRET}"),
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    pages_schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    write_table_dir(data_dir, pages_schema.empty_table(), "pages")
    write_table_dir(data_dir, embeddings_schema.empty_table(), "embeddings")
    return write_table_dir(data_dir, make_documents_table([]))


def test_each_stage_processes_previous_stage_output(spark):
    docs = documents(
        spark,
        SYNTHETIC_DOCS
        + make_edge_case_documents()
        + [(n, prose(n)) for n in range(10, 60)],
    )
    input_dtypes, texts_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        texts_by_stage[name] = dict(docs.select("doc_id", "text").collect())

    assert texts_by_stage["quality_rules"].keys() == {
        2,
        3,
        4,
        5,
        None,
        903,
        904,
        -906,
        *range(10, 60),
    }
    assert (texts_by_stage["line_dedup"][2], texts_by_stage["line_dedup"][3]) == (
        SYNTHETIC_DOCS[1][1],
        prose(3),
    )
    assert texts_by_stage["line_dedup"].keys() - texts_by_stage[
        "jaccard_join"
    ].keys() == {4}
    assert texts_by_stage["secret_scan"][5] == f'{prose(5)} token = "[REDACTED]"'
    assert docs.where("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.best_fit_packing(spark, docs, "").where(
        "bin_id IS NOT NULL"
    )
    assert {row.doc_id for row in packed_df.collect()} == texts_by_stage[
        "secret_scan"
    ].keys()


@pytest.mark.parametrize("query", NATIVE_QUERIES + ROW_WISE_QUERIES + OTHER_QUERIES)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_nodes(spark, small_dir, query, capsys):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(spark, small_dir, query, capsys):
    query(spark, small_dir).explain()
    assert "Exchange" not in capsys.readouterr().out
