"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq

from tests.rows import (
    line,
    run,
    weekdays,
)
from tidebook import cli

DAYS = weekdays(date(2024, 1, 8), 4)


def test_list_prints_available_queries(capsys):
    cli.main(["list"])
    assert "portfolio_value_daily" in capsys.readouterr().out
