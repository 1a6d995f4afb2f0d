"""Tests for Bronze ingestion and file reads. All corrupt file bodies are synthetic."""

import json
from datetime import date
from pathlib import Path

from tests.compare import assert_same_rows, run_sql_definition
from tests.rows import collect_as_set, raw, run
from tidebook.bronze import bar_files
from tidebook.bronze.runs import plan_requests
from tidebook.silver.prices import load_prices
from tidebook.sources.files import list_files
from tidebook.sources.raw import read_raw

DATE_RANGE = ("2024-01-10", "2024-01-11")


def make_feed_bar(day, price):
    return {"date": f"{day}T00:00:00.000Z", "adjClose": price}


def test_plans_requests_per_calendar_day_for_daily_runs_and_per_range_for_backfills(
    spark,
):
    friday = date(2024, 1, 12)
    saturday = date(2024, 1, 13)
    span = (str(friday), str(saturday))
    runs = [run(1, "daily", " spy,,SPY", *span), run(2, "backfill", "a,SPY", *span)]
    runs += [run(3, "backfill", "A", *span), run(4, "daily", "SPY", *span[::-1])]
    requests = plan_requests(raw(spark, "ingest_runs", runs)).drop("run_mode")
    assert sorted(requests.collect()) == [
        (1, "SPY", friday, friday),
        (1, "SPY", saturday, saturday),
        (2, "A", friday, saturday),
        (2, "SPY", friday, saturday),
    ]


def test_reads_bar_files_from_disk_within_date_range(spark, lake, tmp_path):
    archive = tmp_path / "an archive"
    for day, name, body in [
        (10, "A", '{\n"ticker": "A"}'),
        (10, "B", '{"cut'),
        (11, "C", "{}"),
    ]:
        path = Path(archive, f"bars/trade_date=2024-01-{day}/{name}.json")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    bars = bar_files.read_bars(
        lake, list_files(spark, str(archive)), end=date(2024, 1, 10)
    )
    assert collect_as_set(bars, "ticker", "is_corrupt") == {("A", False), (None, True)}
    assert collect_as_set(lake.read_log("corrupt_bar_files"), "body") == {('{"cut',)}


def test_compaction_is_lossless_and_idempotent(spark, lake, odd_dir):
    files = read_raw(spark, odd_dir, "bar_files")
    bar_files.compact(lake, files)
    summary = bar_files.compact(lake, files)
    assert_same_rows(
        bar_files.get_compacted_table(lake).read(),
        bar_files.filter_files_by_date(files),
    )
    assert_same_rows(
        summary.drop("output_files"), run_sql_definition("bar_folder_sizes", odd_dir)
    )
    assert collect_as_set(summary, "output_files") == {(1,)}


def test_compaction_from_disk_preserves_empty_files(spark, lake, tmp_path):
    folder = tmp_path / "an archive+1" / "bars" / "trade_date=2024-01-10"
    folder.mkdir(parents=True)
    (folder / "A.json").write_text("{}")
    (folder / "B é%.json").touch()
    summary = bar_files.compact(lake, list_files(spark, str(tmp_path / "an archive+1")))
    assert collect_as_set(summary, "source_files", "last_path") == {
        (2, "bars/trade_date=2024-01-10/B é%.json")
    }
