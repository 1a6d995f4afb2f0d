"""Tests for piece encoding against SentencePiece, and for round trips with BPE dropout."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    documents,
    make_documents_table,
    write_table_dir,
    to_sorted_tuples,
    make_edge_case_documents,
)
from tidebook.llm import pieces
from tidebook.llm.piece_model import PieceModel
from tidebook.llm.queries import PIECE_BPE, piece_encoding, get_tokenizer_path

EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces ",
    " " * 700,
    "a" * 3000,
    "<s><unk></s><0x41>",
    "\U0010ffff🦆\x00",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_BPE))


@pytest.fixture(scope="module")
def texts(small_dir):
    sample_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    return (
        sample_texts
        + EDGE_CASE_TEXTS
        + [text or "" for _, text in make_edge_case_documents()]
    )


def encode_texts(model, texts, dropout):
    keys = np.random.default_rng(0).integers(2**64, size=len(texts), dtype=np.uint64)
    return pieces.encode_batch(model, texts, keys, dropout)


def test_encoding_without_dropout_matches_sentencepiece(model, texts):
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_BPE)
    )
    assert encode_texts(model, texts, 0).to_pylist() == reference_tokenizer.encode(
        texts
    )


def test_higher_dropout_increases_piece_count_and_stays_lossless(model, texts):
    texts = [*texts, "a literal ▁ mark▁"]
    piece_counts = []
    for dropout in (0, 0.1, 0.5, 1):
        ids = encode_texts(model, texts, dropout)
        assert pieces.decode_batch(model, ids) == texts
        piece_counts.append(len(ids.flatten()))
    assert piece_counts == sorted(set(piece_counts)) and piece_counts[-1] >= sum(
        map(len, texts)
    )


def test_single_merge_is_skipped_at_dropout_rate(model):
    n_skipped = (
        len(encode_texts(model, [" ".join("a" * 20_000)], 0.1).flatten()) - 20_000
    )
    assert 1850 < n_skipped < 2150


def test_vectorized_merge_matches_heap_merge(model, texts, monkeypatch):
    vectorized_ids = encode_texts(model, texts[:3], 0.3)
    monkeypatch.setattr(pieces, "_SHORT_WORD", 1)
    assert encode_texts(model, texts[:3], 0.3) == vectorized_ids


def test_encoding_depends_on_seed_but_not_partitioning(spark, model):
    docs = documents(spark, make_edge_case_documents())

    def encode_and_collect(df, seed):
        df = pieces.encode_pieces(df, model, seed=seed)
        return to_sorted_tuples(df.select("doc_id", "pieces").collect())

    assert (
        encode_and_collect(docs.coalesce(1), 1)
        == encode_and_collect(docs.repartition(3), 1)
        != encode_and_collect(docs, 2)
    )


def test_edge_case_documents_round_trip(spark, tmp_path):
    actual = piece_encoding(
        spark,
        write_table_dir(tmp_path, make_documents_table(make_edge_case_documents())),
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.n_pieces > 0, row.lossless) for row in actual
    ) == (
        to_sorted_tuples(
            (doc_id, bool(text), True) for doc_id, text in make_edge_case_documents()
        )
    )


def test_invalid_ids_decode_to_replacement_characters(model):
    ids = pa.array([None, [], [1, 2], [None, -1, 10**6], [int(model.byte_ids[0xFF])]])
    assert pieces.decode_batch(model, ids) == ["", "", "", "���", "�"]
    assert encode_texts(model, [None, ""], 0.1).to_pylist() == [[], []]
