"""Schemas and reader for the raw input tables."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.session import configure

_BAR_COLUMNS = """
    ticker string, bar_date string, open_price double, high_price double, low_price double,
    close_price double, adj_close double, volume bigint, adj_volume bigint
"""
FILE_LISTING_SCHEMA = "file_path string, body string, written_at timestamp"

RAW_SCHEMAS = {
    "price_bars": f"""
        bar_id bigint, {_BAR_COLUMNS}, div_cash double, split_factor double, landed_at timestamp
    """,
    "price_corrections": f"correction_id bigint, {_BAR_COLUMNS}, received_at timestamp",
    "raw_holdings": """
        portfolio_name string, as_of_date string, ticker string, quantity string,
        uploaded_at timestamp
    """,
    "security_profiles": """
        profile_id bigint, ticker string, issuer_name string, sector string, industry string,
        valid_from date
    """,
    "market_calendar": "calendar_date date, is_open boolean, closed_reason string",
    "ingest_runs": """
        run_id bigint, run_mode string, tickers string, start_date string, end_date string,
        requested_at timestamp
    """,
    "feed_responses": """
        response_id bigint, run_id bigint, ticker string, start_date date, end_date date,
        attempt int, http_status int, body string, fetched_at timestamp
    """,
    "bar_files": FILE_LISTING_SCHEMA,
    "payload_files": FILE_LISTING_SCHEMA,
    "holding_files": FILE_LISTING_SCHEMA,
}


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or folder) with its declared schema."""
    return (
        configure(spark)
        .read.schema(RAW_SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )
