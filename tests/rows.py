"""Helpers for building small raw tables. All tickers, names and prices are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook.sources.raw import RAW_SCHEMAS

NAN = float("nan")
INFINITY = float("inf")
NOON = datetime(2024, 1, 20, 12, tzinfo=UTC)

_ids = itertools.count(1)


def weekdays(start, count):
    days = (start + timedelta(days=offset) for offset in itertools.count())
    return list(itertools.islice((day for day in days if day.weekday() < 5), count))


def later(hours):
    return NOON + timedelta(hours=hours)


def bar(ticker, day, price, **fields):
    bar_date = f"{day}T00:00:00.000Z" if isinstance(day, date) else day
    row = {
        "bar_id": next(_ids),
        "ticker": ticker,
        "bar_date": bar_date,
        "adj_close": price,
    }
    return row | {"landed_at": NOON} | fields


def make_correction(ticker, day, price, hours=0):
    return bar(ticker, day, price, correction_id=next(_ids), received_at=later(hours))


def line(portfolio_name, day, ticker, quantity, uploaded_at=NOON):
    day, quantity = (None if value is None else str(value) for value in (day, quantity))
    fields = ("portfolio_name", "as_of_date", "ticker", "quantity", "uploaded_at")
    return dict(
        zip(fields, (portfolio_name, day, ticker, quantity, uploaded_at), strict=True)
    )


def run(run_id, mode, tickers, start, end):
    fields = ("run_id", "run_mode", "tickers", "start_date", "end_date", "requested_at")
    return dict(zip(fields, (run_id, mode, tickers, start, end, NOON), strict=True))


def make_response(run_id, ticker, start, end, body, status=200, hours=0):
    return {
        "response_id": next(_ids),
        "run_id": run_id,
        "ticker": ticker,
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
        "attempt": 1,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list | dict) else body,
        "fetched_at": later(hours),
    }


def stored_file(path, body, hours=0):
    text = body if isinstance(body, str) else json.dumps(body)
    return {"file_path": path, "body": text, "written_at": later(hours)}


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[name]))
    )


def raw(spark, name, rows):
    """Create a DataFrame with the schema of raw table ``name``. Omitted fields are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_raw(folder, **tables):
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def collect_as_set(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def list_data_files(folder):
    """Return the data file paths under ``folder``. The paths change on every rewrite."""
    return {path for path in Path(folder.removeprefix("file:")).rglob("part-*")}
