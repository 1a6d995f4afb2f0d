"""Star schema definition: three dimension tables and three fact tables in a catalog database."""

from tidebook.conventions import KPI_COLUMNS, SNAPSHOT_KEY
from tidebook.quality.constraints import (
    NAME_BYTES,
    SOURCE_BYTES,
    TICKER_BYTES,
    Constraints,
)
from tidebook.session import qualify_path
from tidebook.sources.lakehouse import PRICE_COLUMNS, Lakehouse, get_database_name
from tidebook.sources.tables import CatalogTable, Table

COLUMNS = {
    "dim_security": "security_id int, ticker string",
    "dim_date": "date_id int, trade_date date",
    "dim_portfolio": "portfolio_id int, portfolio_name string, as_of_date date",
    "fact_market_price_daily": f"trade_date date, ticker string, {PRICE_COLUMNS}",
    "fact_portfolio_position_daily": """
        portfolio_id int, security_id int, date_id int, as_of_date date, quantity double,
        adj_close double, position_value double
    """,
    "fact_portfolio_performance_daily": """
        portfolio_id int, date_id int, trade_date date, portfolio_value double, daily_return double
    """,
}

CONSTRAINTS = {
    "dim_security": Constraints(
        key=["security_id"], unique=["ticker"], max_bytes={"ticker": TICKER_BYTES}
    ),
    "dim_date": Constraints(key=["date_id"], unique=["trade_date"]),
    "dim_portfolio": Constraints(
        key=["portfolio_id"],
        unique=SNAPSHOT_KEY,
        max_bytes={"portfolio_name": NAME_BYTES},
    ),
    "fact_market_price_daily": Constraints(
        key=["trade_date", "ticker"],
        not_null=["adj_close"],
        max_bytes={"ticker": TICKER_BYTES, "source_system": SOURCE_BYTES},
    ),
    "fact_portfolio_position_daily": Constraints(
        key=["portfolio_id", "security_id", "date_id"],
        not_null=["as_of_date", "quantity", "adj_close", "position_value"],
    ),
    "fact_portfolio_performance_daily": Constraints(
        key=["portfolio_id", "date_id"], not_null=["trade_date", "portfolio_value"]
    ),
}


class StarSchema:
    """The Gold tables of one lakehouse. Fact tables are partitioned by day.

    The default ``database`` name is derived from the Gold path, so it is unique per lakehouse.
    """

    def __init__(self, lake: Lakehouse, database: str | None = None):
        self.lake = lake
        self.spark = lake.spark
        self.folder = qualify_path(lake.spark, lake.gold)
        self.database = database or get_database_name("gold", self.folder)
        self.tables: dict[str, CatalogTable] = {}

        self.securities = self._declare("dim_security")
        self.dates = self._declare("dim_date")
        self.portfolios = self._declare("dim_portfolio")
        self.prices = self._declare("fact_market_price_daily", "trade_date", "ticker")
        self.positions = self._declare(
            "fact_portfolio_position_daily", "date_id"
        ).in_place
        self.performance = self._declare(
            "fact_portfolio_performance_daily", "date_id", "portfolio_id"
        )

    @property
    def performance_state(self) -> Table:
        """The performance fact table with two state columns stored on disk but not in the catalog.

        They let an incremental run compute exact KPIs without reading a portfolio's history.
        """
        fact = self.performance
        ddl = ", ".join(
            f"{name} double" for name in (*KPI_COLUMNS, "first_value", "peak_value")
        )
        schema = f"{fact.schema}, {ddl}"
        return Table(
            self.spark, fact.path, schema, fact.partition_by, fact.sort_by, fact.name
        )

    @classmethod
    def open(cls, lake: Lakehouse, database: str | None = None) -> "StarSchema":
        """Open a lakehouse's star schema, creating any missing tables and KPI columns."""
        star = cls(lake, database)
        star.create_tables()
        star.add_kpi_columns()
        return star

    def create_tables(self) -> None:
        """Create the database and the six tables if they do not exist, preserving existing data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{folder}}",
            folder=self.folder,
        )
        for table in self.tables.values():
            table.create()

    def add_kpi_columns(self) -> None:
        """Add the six KPI columns to the performance fact table without rewriting its data."""
        self.performance.add_columns(dict.fromkeys(KPI_COLUMNS, "double"))

    def _declare(
        self, name: str, partition_by: str | None = None, *sort_by: str
    ) -> CatalogTable:
        path = f"{self.folder}/{name}"
        full_name = f"{self.database}.{name}"
        table = CatalogTable(
            self.spark, path, COLUMNS[name], partition_by, sort_by, name=full_name
        )
        self.tables[name] = table
        return table
