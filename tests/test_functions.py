"""Tests for text parsing and numeric functions. All malformed inputs are synthetic."""

import itertools
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from tidebook.functions.numbers import bisect
from tidebook.functions.text import (
    parse_decimal,
    parse_leading_date,
    ticker_list,
    parse_integer,
)


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_parse_leading_date_matches_strict_regex_on_mutated_dates(spark):
    def parse_strict(text):
        match = re.match(r" *(\d{4}-\d\d-\d\d)([T ]|\Z)", text, re.ASCII)
        try:
            return match and date.fromisoformat(match[1])
        except ValueError:
            return None

    base = "2024-02-29T23:00:00-05:00"
    texts = {"0000-01-01", "2023-02-29", *(base[:length] for length in range(12))}
    for (i, j), a, b in itertools.product(
        itertools.combinations(range(11), 2), *["-+ T\t0٣"] * 2
    ):
        texts |= {
            base[:i] + a + base[i + 1 : j] + b + base[j + 1 :],
            base[:i] + a + base[i:],
        }
    assert evaluate(spark, texts, parse_leading_date("text")) == {
        text: parse_strict(text) for text in texts
    }


def test_parse_decimal_accepts_only_decimal_notation(spark):
    expected = {
        " -1.5e2 ": -150.0,
        ".5": 0.5,
        "5d": None,
        "0x1p3": None,
        "5\t": None,
        "NaN": None,
    }
    assert evaluate(spark, expected, parse_decimal(F.col("text"))) == expected


def test_parse_integer_truncates_toward_zero_and_preserves_bigint_precision(spark):
    expected = {
        "-12.7": -12,
        "9007199254740993": 9007199254740993,
        "1e30": None,
        "n/a": None,
    }
    assert evaluate(spark, expected, parse_integer(F.col("text"))) == expected


def test_ticker_list_preserves_order_and_duplicates(spark):
    expected = {"b,\ta\n,, B": ["B", "A", "B"], " , ": [], None: []}
    assert evaluate(spark, expected, ticker_list(F.col("text"))) == expected


def test_bisect_finds_root_only_when_bracketed(spark):
    root = bisect(lambda x: x * x - F.col("text").cast("double"), 0.0, 10.0)
    assert evaluate(spark, ["2", "200"], root) == {
        "2": pytest.approx(2**0.5),
        "200": None,
    }
