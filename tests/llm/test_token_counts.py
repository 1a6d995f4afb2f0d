"""Tests for token counts, using the ``tokenizers`` library as the reference."""

import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_table,
    write_table_dir,
    to_sorted_tuples,
    make_edge_case_documents,
)
from tidebook.llm.queries import BYTE_BPE, token_counts, get_tokenizer_path
from tidebook.llm.token_counts import TokenCounter, read_tokenizer


@pytest.fixture(scope="module")
def true_count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(*read_tokenizer(get_tokenizer_path(BYTE_BPE)), {})


def test_counts_match_reference_for_sample_and_edge_case_documents(
    spark, tmp_path, small_dir, true_count
):
    sample_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    rows = [
        *enumerate(sample_texts),
        *make_edge_case_documents(),
        (1, " a" * 1024),
        (2, " a" * 1025),
    ]
    actual = token_counts(
        spark, write_table_dir(tmp_path, make_documents_table(rows))
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, len((text or "").encode()), true_count(text), true_count(text) > 1024)
        for doc_id, text in rows
    )


def test_counts_match_reference_for_fuzzed_text(counter, true_count):
    fragments = [
        *" \n\t\r\x1c\x85\xa0　'sStaeé1²½.-_漢😀",
        "'ll",
        "  ",
        "<|endoftext|>",
        "<|",
        "the",
    ]
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert counter.count(text) == true_count(text), repr(text)


def test_unicode_character_classes_match_reference(counter, true_count):
    for block_start in [*range(0, 0xD800, 256), *range(0xE000, 0x34000, 256)]:
        text = "".join(
            f"{chr(code_point)}'s "
            for code_point in range(block_start, block_start + 256)
        )
        assert counter.count(text) == true_count(text), hex(block_start)


def test_very_long_words_with_tied_merges(counter, true_count):
    for text in ("a" * 100_001, "=" * 50_000, "ab" * 20_000, " " * 20_000 + "x"):
        assert counter.count(text) == true_count(text)


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))
