"""End-to-end tests: incremental loads, restatements and restarts must match a full rebuild."""

import random
from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import DAYS
from tests.rows import (
    collect_as_set,
    bar,
    list_data_files,
    line,
    raw,
    run,
)
from tidebook.plans.batches import get_batch_log, load_in_batches
from tidebook.silver.prices import clean_prices, store_prices

RAW_HOLDINGS = [
    line("Pair", DAYS[0], "MMM", 3),
    line("Pair", DAYS[0], "SPY", 1),
    line("Single", DAYS[1], "NNN", 2),
]


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


def stop(*_):
    raise SimulatedFailure


def history(days):
    rng = random.Random(1)
    return [
        bar(t, day, rng.uniform(5, 15)) for day in days for t in ("SPY", "MMM", "NNN")
    ]


def test_resume_skips_completed_batches_and_reprocesses_partial_batch(spark, lake):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2)]
    bars = raw(spark, "price_bars", history(days))
    load_in_batches(lake, bars, max_batches=1)
    completed_files = list_data_files(lake.prices.path)
    store_prices(lake, raw(spark, "price_bars", [bar("SPY", days[1], 1.0)]))

    staged_files = list_data_files(f"{lake.silver}/staged_prices")
    load_in_batches(lake, bars)
    assert staged_files == list_data_files(f"{lake.silver}/staged_prices")
    assert completed_files < list_data_files(lake.prices.path)
    assert collect_as_set(get_batch_log(lake).read(), "silver_rows", "run_number") == {
        (3, 1),
        (6, 2),
    }
    expected = clean_prices(bars)
    assert_same_rows(lake.prices.read().select(*expected.columns), expected)
