"""Tests for licence scanning against a brute-force phrase search and on edited notices."""

import re

from tests.llm.corpus import (
    documents,
    make_documents_table,
    write_table_dir,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
)
from tidebook.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES, Template
from tidebook.llm.licenses import license_spans
from tidebook.llm.queries import license_scan

MIT = next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_license_scan(doc_id, text):
    words = tokenize(text)
    matches = [
        (start, phrase.label)
        for phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + phrase.text.count(" ") + 1] == phrase.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    span = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *span, ",".join(sorted(labels))


def test_base_phrases_match_reference_scan(spark, tmp_path):
    rows = make_edge_case_documents() + [
        (1, "CC-BY cc by,cc\nBY by cc"),
        (2, "all rights all rights reserved; GNU General_Public License, version 3"),
        (3, "all rights reservedé, acc by, cc bye, general license public, all rights"),
        (4, prose(4, 30_000) + " All Rights Reserved"),
        (None, "cc by"),
        (5, "cc by"),
        (5, "cc by"),
        (5, "released under the MIT license"),
    ]
    actual = license_scan(
        spark, write_table_dir(tmp_path, make_documents_table(rows))
    ).collect()
    assert to_sorted_tuples(row[:6] for row in actual) == to_sorted_tuples(
        reference_license_scan(*row) for row in rows
    )
    assert {
        (row.doc_id, row.labels, row.score) for row in actual if row.labels or row.score
    } == {
        (1, "cc-by", 1),
        (2, "gpl,gpl-3.0,reserved", 1),
        (4, "reserved", 1),
        (None, "cc-by", 1),
        (5, "cc-by", 1),
        (5, "mit", 1),
    }


def test_matches_edited_notices_as_one_span_and_ignores_fragments(spark):
    words = tokenize(MIT)
    n_words = len(words)
    edited = (
        words[:10]
        + ["quite", "truly"]
        + words[10:25]
        + words[26:40]
        + ["other"]
        + words[41:]
    )
    rows = [
        (1, f"{prose(1, 7)} {MIT} {MIT}"),
        (2, " ".join(edited)),
        (3, " ".join(words[:20])),
        (4, " ".join(words[n_words // 2 :] + words[: n_words // 2])),
    ]
    spans = license_spans(documents(spark, rows))
    assert sorted(
        spans.select("doc_id", "label", "start_word", "end_word", "score").collect()
    ) == [
        (1, "mit", 7, 7 + n_words, 1),
        (1, "mit", 7 + n_words, 7 + 2 * n_words, 1),
        (2, "mit", 0, n_words + 1, (n_words - 2) / (n_words + 1)),
    ]


def test_custom_templates_support_any_length_and_alphabet(spark):
    templates = [Template("a", "one", "Gemeinfrei"), Template("b", "none", "?!")]
    templates.append(Template("c", "two", "Tous droits réservés"))
    rows = [(1, "GEMEINFREI: tous DROITS réservés"), (2, "tous droits rÉservés")]
    spans = license_spans(documents(spark, rows), templates).select(
        "doc_id", "label", "start_word"
    )
    assert sorted(spans.collect()) == [(1, "one", 0), (1, "two", 1)]
