"""Skew-resistant joins: size-checked broadcasts and salting of hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.numbers import hash_bucket
from tidebook.session import materialize

# Maximum broadcast size for data that grows with the input.
BROADCAST_BYTES = 64 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of a materialised DataFrame from the byte length of its rows as JSON."""
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its estimated size is at most ``limit`` bytes.

    Larger DataFrames are returned without a hint, for use in a shuffle join.
    """
    df = materialize(df)
    return F.broadcast(df) if estimate_size_bytes(df) <= limit else df


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: list[str],
    salt_columns: list[str],
    how: str = "inner",
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Run an equi-join, salting each hot key of ``skewed_df`` in proportion to its row count.

    Rows of ``skewed_df`` are salted by hashing ``salt_columns``, and matching rows of ``other_df``
    are replicated once per salt. Adaptive query execution is not a substitute: it detects skew
    by input bytes rather than fan-out, and skips joins that directly follow an aggregation.

    ``how`` may be any join type that drops unmatched rows of ``other_df``. ``skewed_df`` is read
    twice.
    """
    hot_key_counts = (
        skewed_df.groupBy(*join_keys).count().filter(f"count > {rows_per_salt}")
    )
    hot_keys = materialize(
        hot_key_counts.selectExpr(
            *join_keys, f"int(ceil(count / {rows_per_salt})) AS _salts"
        )
    )
    hot_keys_bytes = estimate_size_bytes(hot_keys)
    if not hot_keys_bytes:
        return skewed_df.join(other_df, join_keys, how)
    if hot_keys_bytes <= BROADCAST_BYTES:
        hot_keys = F.broadcast(hot_keys)
    num_salts = F.expr("coalesce(_salts, 1)")
    salted = skewed_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", hash_bucket(salt_columns, num_salts)
    )
    replicated = other_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
