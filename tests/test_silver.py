"""Tests for Silver loads, idempotent reruns and upserts."""

from datetime import date
from pathlib import Path

import pytest
from tests.rows import (
    NAN,
    collect_as_set,
    bar,
    list_data_files,
    line,
    raw,
    weekdays,
)
from tidebook.silver.holdings import (
    get_invalid_lines,
    load_holdings,
    merge_uploads,
    store_holdings,
)
from tidebook.silver.prices import clean_prices, load_prices, store_prices

MONDAY, TUESDAY, WEDNESDAY = weekdays(date(2024, 1, 8), 3)


def write_text(path, text):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text, encoding="utf-8")


def test_single_date_load_preserves_other_partitions_despite_misfiled_bar(spark, lake):
    bars = [
        bar(ticker, day, 10.0) for ticker in ("AAA", "BBB") for day in (MONDAY, TUESDAY)
    ]
    store_prices(lake, raw(spark, "price_bars", bars))
    # The file ends with a synthetic malformed record.
    lines = [
        f'{{"ticker":"AAA","date":"{day}","adjClose":"5"}}' for day in (MONDAY, TUESDAY)
    ]
    write_text(
        f"{lake.bar_folder}/trade_date={TUESDAY}/AAA.json", "\n".join([*lines, "{cut"])
    )

    for _ in range(2):
        load_prices(lake, start=TUESDAY, end=TUESDAY)
    assert collect_as_set(lake.prices.read(), "ticker", "trade_date", "adj_close") == {
        ("AAA", MONDAY, 10),
        ("BBB", MONDAY, 10),
        ("AAA", TUESDAY, 5),
    }
    reasons = lake.read_log("rejected_bars").select("reason").collect()
    assert sorted(reasons) == [("misfiled",), ("null_ticker",)]


def test_date_range_load_registers_only_written_partitions(spark, lake):
    lake.register_silver()
    Path(lake.silver, "market_price_daily", f"trade_date={MONDAY}").mkdir(parents=True)
    bars = raw(spark, "price_bars", [bar("AAA", TUESDAY, 10.0)])
    store_prices(lake, bars, span=(TUESDAY, WEDNESDAY))
    partitions = spark.sql(f"SHOW PARTITIONS {lake.prices.name}")
    assert collect_as_set(partitions, "partition") == {(f"trade_date={TUESDAY}",)}
    assert collect_as_set(spark.table(lake.prices.name), "ticker", "trade_date") == {
        ("AAA", TUESDAY)
    }


def test_load_rejects_end_before_start(lake):
    with pytest.raises(ValueError, match="before the start"):
        load_prices(lake, start=TUESDAY, end=MONDAY)


def test_strict_cleaning_rejects_blanks_and_non_finite_numbers(spark):
    bars = [bar("AAA", MONDAY, NAN), bar("AAA", MONDAY, 3.0), bar(" ", MONDAY, 3.0)]
    prices = clean_prices(raw(spark, "price_bars", bars), strict=True)
    assert collect_as_set(prices, "ticker", "adj_close") == {("AAA", 3)}

    lines = raw(
        spark,
        "raw_holdings",
        [line(" ", MONDAY, "A", 1), line("P", MONDAY, "A", "NaN")],
    )
    assert get_invalid_lines(lines).isEmpty()
    assert collect_as_set(get_invalid_lines(lines, strict=True), "reason") == {
        ("blank_name",),
        ("not_finite",),
    }


def test_uploads_take_as_of_date_from_partition_path(lake):
    header = "portfolio_name,as_of_date,ticker,quantity"
    csv_text = (
        f"\N{BOM}{header}\r\nSteady Yield,2020-01-01,brk.b,10\r\n\r\nBold,,AAA,x\r\n"
    )
    write_text(f"{lake.upload_folder}/as_of_date={MONDAY}/a.csv", csv_text)
    write_text(
        f"{lake.upload_folder}/inbox/b.csv", f'{header}\n"Bold, B",{TUESDAY},AAA,1.5\n'
    )
    load_holdings(lake)
    assert collect_as_set(
        lake.holdings.read(), "portfolio_id", "as_of_date", "ticker", "quantity"
    ) == {
        (2, MONDAY, "BRK.B", 10),
        (1, TUESDAY, "AAA", 1.5),
    }
    assert collect_as_set(lake.portfolios.read(), "*") == {
        (1, "Bold, B"),
        (2, "Steady Yield"),
    }
    assert collect_as_set(lake.read_log("rejected_holdings"), "reason") == {
        ("bad_quantity",)
    }


def test_merge_uploads_reassigns_existing_ids_and_is_idempotent(spark, lake):
    existing_rows = [line("Alder", MONDAY, "AAA", 5), line("Cedar", TUESDAY, "AAA", 5)]
    store_holdings(lake, raw(spark, "raw_holdings", existing_rows))
    old_files = list_data_files(f"{lake.holdings.path}/as_of_date={MONDAY}")
    expected = {(1, "Alder"), (2, "Birch"), (3, "Cedar")}

    for _ in range(2):
        merge_uploads(
            lake, raw(spark, "raw_holdings", [line("Birch", WEDNESDAY, "AAA", 1)])
        )
        assert (
            collect_as_set(lake.holdings.read(), "portfolio_id", "portfolio_name")
            == expected
        )
        assert collect_as_set(lake.portfolios.read(), "*") == expected
        assert lake.holdings.read().count() == 3
    assert list_data_files(f"{lake.holdings.path}/as_of_date={MONDAY}") == old_files


def test_registered_tables_are_external_and_reflect_later_loads(spark, lake):
    for _ in range(2):
        lake.register_silver()
    assert spark.table(lake.prices.name).isEmpty()
    store_prices(lake, raw(spark, "price_bars", [bar("A", MONDAY, 1.0)]))
    assert spark.newSession().table(lake.prices.name).count() == 1
    spark.sql(f"DROP TABLE {lake.prices.name}")
    assert lake.prices.read().count() == 1
