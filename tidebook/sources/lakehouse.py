"""Storage layout and table definitions for the lakehouse layers and logs."""

import hashlib
import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidebook.session import qualify_path, configure, create_scratch_folder
from tidebook.sources.raw import FILE_LISTING_SCHEMA
from tidebook.sources.tables import Table

logger = logging.getLogger(__name__)

_PRICE_VALUE_COLUMNS = """
    open double, high double, low double, close double, adj_close double,
    volume bigint, adj_volume bigint
"""
PRICE_COLUMNS = (
    f"{_PRICE_VALUE_COLUMNS}, ingested_at_utc timestamp, source_system string"
)
SILVER_PRICES_SCHEMA = f"ticker string, trade_date date, {PRICE_COLUMNS}"
SILVER_HOLDINGS_SCHEMA = """
    portfolio_id int, portfolio_name string, as_of_date date, ticker string, quantity double,
    source string, ingested_at timestamp
"""
SILVER_PORTFOLIOS_SCHEMA = "portfolio_id int, portfolio_name string"
SECTOR_HISTORY_SCHEMA = """
    ticker string, valid_from date, valid_to date, sector string, industry string, version int,
    is_current boolean
"""
DAILY_PAYLOADS_SCHEMA = (
    "partition_date date, ticker string, payload string, request_meta string"
)
PRICE_AMENDMENTS_SCHEMA = f"""
    ticker string, trade_date date, {_PRICE_VALUE_COLUMNS}, received_at timestamp, correction_id bigint,
    file_path string, position int, month date
"""
HOLDING_AMENDMENTS_SCHEMA = (
    "portfolio_name string, as_of_date date, ticker string, quantity double"
)
MISSING_PRICES_SCHEMA = """
    ticker string, trade_date date, opened_by string, status string, reason string,
    snapshots bigint
"""


def get_database_name(layer: str, folder: str) -> str:
    """Build a database name from a hash of the layer's full path, so lakehouses never share one."""
    return f"{layer}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class Lakehouse:
    """The Bronze, Silver, Gold and log locations passed to every job."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    logs: str

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Lakehouse":
        """Create a lakehouse with its Bronze, Silver, Gold and log folders under ``root``."""
        layers = ("bronze", "silver", "gold", "logs")
        return cls(spark, *(f"{root.rstrip('/')}/{layer}" for layer in layers))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch space for a trial run of a job."""
        return cls.under(spark, create_scratch_folder(spark))

    @property
    def bar_folder(self) -> str:
        """Path to the Bronze JSON bars, partitioned by date."""
        return f"{self.bronze}/bars"

    @property
    def upload_folder(self) -> str:
        """Path to the Bronze holdings CSV files."""
        return f"{self.bronze}/portfolio"

    @property
    def daily_payloads(self) -> Table:
        """Bronze daily payloads, with the raw body and JSON lineage metadata per date and ticker."""
        path = f"{self.bronze}/eod"
        return Table(
            self.spark, path, DAILY_PAYLOADS_SCHEMA, "partition_date", ("ticker",)
        )

    @property
    def holding_files(self) -> Table:
        """Bronze portfolio files ingested from a file listing, with their paths and raw text."""
        path = f"{self.bronze}/portfolio_files"
        return Table(self.spark, path, f"{FILE_LISTING_SCHEMA}, bucket int", "bucket")

    @property
    def price_amendments(self) -> Table:
        """The latest amendment for each corrected, deleted or merged bar, reapplied on every load."""
        path = f"{self.bronze}/price_amendments"
        return Table(
            self.spark, path, PRICE_AMENDMENTS_SCHEMA, "month", ("trade_date",)
        )

    @property
    def holding_amendments(self) -> Table:
        """The latest merged quantity for each holding, reapplied on every load."""
        path = f"{self.bronze}/holding_amendments"
        return Table(self.spark, path, HOLDING_AMENDMENTS_SCHEMA, "as_of_date")

    @property
    def prices(self) -> Table:
        """Silver prices, sorted by ticker within each partition so ticker filters skip row groups."""
        table = self._silver(
            "market_price_daily", SILVER_PRICES_SCHEMA, "trade_date", "ticker"
        )
        return replace(table, name=f"{self.silver_database}.silver_market_price_daily")

    @property
    def holdings(self) -> Table:
        """Silver holdings."""
        return self._silver(
            "portfolio_holdings", SILVER_HOLDINGS_SCHEMA, "as_of_date", "portfolio_id"
        )

    @property
    def portfolios(self) -> Table:
        """The Silver portfolio dimension, with one ID per portfolio name."""
        return self._silver("dim_portfolio", SILVER_PORTFOLIOS_SCHEMA)

    @property
    def sector_history(self) -> Table:
        """The Silver SCD Type 2 history of each ticker's sector and industry."""
        return self._silver("sector_history", SECTOR_HISTORY_SCHEMA)

    @property
    def missing_prices(self) -> Table:
        """The log of current and past missing prices for held tickers, by trade date."""
        return Table(
            self.spark,
            f"{self.logs}/missing_prices",
            MISSING_PRICES_SCHEMA,
            "trade_date",
        )

    @cached_property
    def _silver_folder(self) -> str:
        return qualify_path(self.spark, self.silver)

    @property
    def silver_database(self) -> str:
        """Name of the catalog database for the Silver tables."""
        return get_database_name("silver", self._silver_folder)

    def register_silver(self) -> None:
        """Register the Silver tables in the catalog. Later loads keep their metadata up to date."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.silver_database} LOCATION {{folder}}",
            folder=f"{self._silver_folder}/catalog",
        )
        for table in (self.prices, self.holdings, self.portfolios, self.sector_history):
            table.create()

    def _silver(
        self, name: str, schema: str, partition_by: str | None = None, *sort_by: str
    ) -> Table:
        path = f"{self._silver_folder}/{name}"
        qualified_name = f"{self.silver_database}.{name}"
        return Table(self.spark, path, schema, partition_by, sort_by, qualified_name)

    def log(self, name: str, df: DataFrame, load_name: str = "all") -> DataFrame:
        """Write one load's rows to the log table ``name`` and read them back.

        Each load has its own partition, so a rerun overwrites only that load's rows.
        """
        path = f"{self.logs}/{name}/load={load_name}"
        df.hint("rebalance").write.mode("overwrite").parquet(path)
        logger.info("wrote the %s log to %s", name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_log(self, name: str) -> DataFrame:
        """Read a log table across all loads, identified by the ``load`` partition column."""
        return self.spark.read.parquet(f"{self.logs}/{name}", mergeSchema=True)
