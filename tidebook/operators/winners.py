"""Deterministic deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    df: DataFrame, keys: list[str], order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, breaking ties on the remaining columns.

    Uses an aggregation rather than a window, so each task reduces a hot key to a single row
    before the shuffle. ``extra_aggs`` are additional aggregates over all rows of each key.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner"), *extra_aggs
    )
    return deduplicated.select("*", "_winner.*").drop("_winner")
