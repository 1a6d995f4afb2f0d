"""Tests for quality signals against reference counts, and the label model against ground truth."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import (
    documents,
    make_documents_table,
    write_table_dir,
    to_sorted_tuples,
    make_edge_case_documents,
    prose,
)
from tidebook.llm.quality import (
    RULES,
    run_expectation_maximisation,
    keep_good_documents,
)
from tidebook.llm.queries import quality_rules


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_signals_match_reference_metrics(spark, tmp_path):
    rows = make_edge_case_documents() + [
        (1, "a b c d e a b c d e " + prose(1, 40)),
        (2, "a b c d e a b c d e " + prose(2, 39)),
        (3, "x x x x x x"),
        (4, "A b c d e a b c d e"),
        (5, "one #line\none #line\n \n \none #line \n<*$%&|>"),
    ]
    actual = quality_rules(
        spark, write_table_dir(tmp_path, make_documents_table(rows))
    ).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        reference_quality_metrics(*row) for row in rows
    )
    assert not any(row.base_failed and row.kept for row in actual)


def test_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.linspace(0.55, 0.97, len(RULES))
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((30_000, len(RULES))) < accuracies, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = 0
    model = run_expectation_maximisation(
        RULES, *np.unique(votes, axis=0, return_counts=True)
    )
    assert abs(model.good_share - 0.7) < 0.02
    np.testing.assert_allclose(model.accuracy_on_good, accuracies, atol=0.02)
    np.testing.assert_allclose(model.accuracy_on_bad, accuracies, atol=0.02)


def test_predictions_match_held_out_labels(spark, large_dir):
    labels = pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    predictions_df = (
        quality_rules(spark, large_dir)
        .where("NOT base_failed")
        .select("doc_id", "kept")
    )
    keep_rate_by_label = (
        labels.merge(predictions_df.toArrow().to_pandas())
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate_by_label[1] > 0.995 and keep_rate_by_label[0] < 0.05


def test_rejection_requires_multiple_failed_rules(spark):
    clean_rows = [(n, prose(n)) for n in range(200)] + [(200, prose(200).upper())]
    # The phone number and the low-quality texts are synthetic test data.
    clean_rows.append((201, f"{prose(201, 9)} +1 (000) 555-0100 0000111122223333"))
    low_quality_rows = [(300 + n, prose(n).replace(" ", "### ")) for n in range(20)]
    low_quality_rows += [
        (400 + n, prose(n).upper().replace(" ", "!! ")) for n in range(20)
    ]
    docs = documents(spark, clean_rows + low_quality_rows + make_edge_case_documents())
    filtered_df = keep_good_documents(docs)
    assert filtered_df.columns == docs.columns
    valid_edge_cases = [
        row
        for row in make_edge_case_documents()
        if not reference_quality_metrics(*row)[-1]
    ]
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(clean_rows + valid_edge_cases)


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [(n, prose(n, 10 + n)) for n in range(150)]
    assert keep_good_documents(documents(spark, rows)).count() == len(rows)
