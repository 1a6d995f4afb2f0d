"""Numeric column expressions used throughout the analytics."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_positive(column: str) -> Column:
    """Return true for finite positive values. NaN fails because Spark orders it above infinity."""
    return F.expr(f"{column} > 0 AND {column} < double('Infinity')")


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``current``, or null if either is null."""
    return F.try_divide(current, previous) - 1


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def bisect(
    func: Callable[[Column], Column], low: float, high: float, iterations: int = 60
) -> Column:
    """Find a root of ``func`` per row by bisection; null unless the bounds give opposite signs."""
    sign_at_low = F.signum(func(F.lit(low)))

    def bisect_step(left: Column, iteration: Column) -> Column:
        midpoint = left + (high - low) / F.pow(2, iteration)
        return F.when(F.signum(func(midpoint)) == sign_at_low, midpoint).otherwise(left)

    root = F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)), F.lit(float(low)), bisect_step
    )
    return F.when(sign_at_low * func(F.lit(high)) < 0, root)


def hash_bucket(columns: list[str], num_buckets: Column | int) -> Column:
    """Hash ``columns`` to a bucket in ``[0, num_buckets)``, deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), num_buckets).cast("int")
