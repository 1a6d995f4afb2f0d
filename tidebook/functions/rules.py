"""Ordered, named validation rules that provide both a row filter and a rejection reason."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each rule name to its failure condition, in order of precedence.
Rules = dict[str, Column]


def first_failed_rule(rules: Rules, default: str | None = None) -> Column:
    """Return the name of the first rule a row fails, or ``default`` if it fails none."""
    return F.coalesce(
        *(F.when(failed, name) for name, failed in rules.items()), F.lit(default)
    )


def all_failed_rules(rules: Rules) -> Column:
    """Return an array of the names of all rules a row fails."""
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.items()))
    )


def passes_all_rules(rules: Rules) -> Column:
    """Return true if a row passes every rule, as a conjunction to allow predicate pushdown."""
    return reduce(operator.and_, (~failed for failed in rules.values()))
