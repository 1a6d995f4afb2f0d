"""Parse raw strings into typed values. Invalid input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_DATE_PATTERN = r"^ *(?!0000)\d\d\d\d-\d\d-\d\d(?![^T ])"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_NON_FINITE_PATTERN = r"(?i:nan|[+-]?inf(?:inity)?)"
_ASCII_WHITESPACE = " \t\n\r\f\v"


def parse_once(expression: Column) -> Column:
    """Wrap ``expression`` so downstream filters reuse its result instead of re-evaluating it.

    Spark inlines an expression into every filter on its result, but not through a generator.
    """
    return F.explode_outer(F.array(expression))


def parse_leading_date(column: str) -> Column:
    """Parse a valid leading ``YYYY-MM-DD`` date, either alone or followed by ``T`` or a space.

    Any trailing time and time zone are ignored, so a bar never shifts to an adjacent day.
    """
    text = F.col(column).cast("string")
    return F.when(text.rlike(_LEADING_DATE_PATTERN), text.try_cast("date"))


def parse_strict_date(column: str) -> Column:
    """Parse a string that contains only a valid ``YYYY-MM-DD`` date."""
    return F.when(F.length(column) == 10, parse_leading_date(column))


def date_prefix(text: Column) -> Column:
    """Return the first ten characters as a bar's unvalidated partition date; null if too short."""
    return F.when(F.length(text) >= 10, F.substring(text, 1, 10))


def parse_decimal(text: Column, non_finite: Column | bool = False) -> Column:
    """Parse a decimal string, with optional sign and exponent, as a double.

    NaN and Infinity literals are accepted only when ``non_finite`` is true. A plain cast would
    also accept Java literals such as ``5d`` or ``0x1p3``.
    """
    is_decimal, is_non_finite = (
        text.rlike(rf"^ *(?:{pattern}) *\z")
        for pattern in (_DECIMAL_PATTERN, _NON_FINITE_PATTERN)
    )
    return F.when(
        is_decimal | (F.lit(non_finite) & is_non_finite), text.try_cast("double")
    )


def parse_integer(text: Column) -> Column:
    """Parse a number as a bigint, truncating toward zero. Integers keep full precision."""
    return F.coalesce(text.try_cast("bigint"), parse_decimal(text).try_cast("bigint"))


def normalize_ticker(text: Column) -> Column:
    """Trim a ticker and convert it to upper case."""
    return F.upper(F.trim(text))


def ticker_list(text: Column) -> Column:
    """Split on commas into trimmed, upper-case, non-blank tickers, keeping order and duplicates."""
    tokens = F.split(F.upper(F.coalesce(text, F.lit(""))), ",")
    stripped = F.transform(
        tokens, lambda token: F.btrim(token, F.lit(_ASCII_WHITESPACE))
    )
    return F.array_remove(stripped, "")
