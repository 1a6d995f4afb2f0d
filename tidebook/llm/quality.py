"""Quality filtering by weak supervision, based on Dawid and Skene (1979).

Each rule votes for a document, votes against it, or abstains. Expectation-maximisation estimates
each rule's accuracy from the agreement between rules alone. A document is scored by its posterior
probability of being good, so that one unreliable rule cannot reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import limit_arrow_batch_size
from tidebook.llm.frames import materialize
from tidebook.llm.quality_signals import compute_text_signals


class Rule(NamedTuple):
    """A labelling rule, with SQL predicates on the signals for positive and negative votes."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.25 * n_words"),
    Rule(
        "bare marks", "n_bare_marks < 0.05 * n_words", "n_bare_marks > 0.25 * n_words"
    ),
    Rule(
        "letters",
        "n_letters > 0.9 * word_chars",
        "n_words >= 50 AND n_letters < 0.7 * word_chars",
    ),
    Rule("capitals", "n_capitals < 0.2 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations < 0.03 * n_words",
        "n_exclamations > 0.25 * n_words",
    ),
    Rule(
        "sentences",
        "n_sentence_marks BETWEEN 0.02 * n_words AND 0.4 * n_words",
        "n_words >= 50 AND n_sentence_marks NOT BETWEEN 0.005 * n_words AND 0.8 * n_words",
    ),
    Rule(
        "stop words",
        "n_stop_words > 0.12 * n_words",
        "n_words >= 30 AND n_stop_words < 0.05 * n_words",
    ),
    Rule("stutters", "n_stutters < 0.05 * n_words", "n_stutters > 0.25 * n_words"),
    Rule(
        "repeated passages",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    Rule(
        "repeated lines",
        "n_lines > 2 AND n_dup_lines = 0",
        "n_dup_lines > 0.4 * n_lines",
    ),
)

# Hard filter for texts too short or too repetitive to train on, regardless of the rules' votes.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and bad ones."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the positive and negative vote weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        prior, pos_weights, neg_weights = self.weights()
        log_odds = F.lit(prior)
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            log_odds += _vote(rule, pos_weight, neg_weight)
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the signals, the quality score and filter flags for each row of ``docs``.

    ``quality`` is the posterior under a model fitted to all of ``docs``. ``kept`` is true when it
    is at least ``min_probability`` and ``base_failed`` is false. Null and empty texts fail the base
    filter. Ids are passed through, duplicate rows each count, and other columns are ignored.
    """
    signals = materialize(_compute_signals(docs, F.col("doc_id")))
    return _with_quality_scores(
        signals, fit_label_model(signals, rules), min_probability
    )


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all columns unchanged.

    Signals are computed twice, to fit and to filter, which is cheaper than shuffling the texts.
    """
    model = fit_label_model(_compute_signals(docs), rules)
    signals = _compute_signals(docs, F.struct("*").alias("document"))
    return (
        _with_quality_scores(signals, model, min_probability)
        .filter("kept")
        .select("document.*")
    )


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the model to all rows, aggregated in Spark to at most 3 ** len(rules) vote patterns."""
    pattern = F.array(*(_vote(rule, 1, -1) for rule in rules)).cast("array<tinyint>")
    pattern_counts = sorted(signals.groupBy(pattern).count().collect())
    votes = np.array([row[0] for row in pattern_counts]).reshape(
        len(pattern_counts), len(rules)
    )
    return run_expectation_maximisation(
        rules, votes, np.array([row[1] for row in pattern_counts])
    )


def run_expectation_maximisation(
    rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Estimate rule accuracies from vote patterns (1, -1, or 0 to abstain) and their frequencies."""
    pos_votes = (votes > 0).astype(float)
    neg_votes = (votes < 0).astype(float)
    p_good = np.where(neg_votes.sum(axis=1) < 2, 1.0, 0.0)
    for _ in range(_MAX_ITERATIONS):
        model = _run_maximisation_step(
            rules, pos_votes, neg_votes, counts * p_good, counts * (1 - p_good)
        )
        prior, pos_weights, neg_weights = model.weights()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-prior - pos_votes @ pos_weights - neg_votes @ neg_weights)
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def _run_maximisation_step(
    rules: Sequence[Rule],
    pos_votes: np.ndarray,
    neg_votes: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
) -> LabelModel:
    """Run the maximisation step with add-one smoothing.

    Votes alone cannot identify which class is good. Lower bounds resolve the ambiguity: the prior
    is at least 0.5, and no vote counts as evidence for the opposite class. A text with no negative
    votes therefore always passes.
    """
    accuracy_on_good = np.maximum(
        (good_counts @ pos_votes + 1) / (good_counts @ (pos_votes + neg_votes) + 2), 0.5
    )
    accuracy_on_bad = np.maximum(
        (bad_counts @ neg_votes + 1) / (bad_counts @ (pos_votes + neg_votes) + 2),
        1 - accuracy_on_good,
    )
    good_share = max(
        (good_counts.sum() + 1) / (good_counts.sum() + bad_counts.sum() + 2), 0.5
    )
    return LabelModel(rules, good_share, accuracy_on_good, accuracy_on_bad)


def _vote(rule: Rule, pos_weight: float, neg_weight: float) -> Column:
    return (
        F.when(F.expr(rule.bad), neg_weight)
        .when(F.expr(rule.good), pos_weight)
        .otherwise(0)
    )


def _compute_signals(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    signals = limit_arrow_batch_size(docs).select(
        *passthrough_cols, compute_text_signals(F.col("text")).alias("signals")
    )
    return signals.select(*signals.columns[:-1], "signals.*")


def _with_quality_scores(
    signals: DataFrame, model: LabelModel, min_probability: float
) -> DataFrame:
    return signals.withColumns(
        {"base_failed": F.expr(BASE_FAILED), "quality": model.posterior()}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))
