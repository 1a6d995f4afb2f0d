"""Keys, labels and market conventions shared by every layer."""

from datetime import UTC, datetime

BENCHMARK = "SPY"
TRADING_DAYS_PER_YEAR = 252
TRADING_DAYS_PER_QUARTER = 63
TRADING_DAYS_PER_MONTH = 21

# A standard deviation or drawdown smaller than this is floating-point noise.
EPSILON = 1e-9

# Lineage metadata added to stored rows: the price vendor, its endpoint and the holdings source.
PRICE_SOURCE = "tiingo"
PRICE_ENDPOINT = "/tiingo/daily/{ticker}/prices"
HOLDINGS_SOURCE = "portfolio_csv"

# Fixed timestamp for trial runs in a scratch lakehouse, so their results are reproducible.
TRIAL_RUN_TIME = datetime(2024, 7, 16, tzinfo=UTC)

UNKNOWN = "Unknown"
ALL = "ALL"

PRICE_KEY = ["ticker", "trade_date"]
PRICE_VALUE_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "adj_volume",
]

# A snapshot is one portfolio's holdings on one as-of date.
SNAPSHOT_KEY = ["portfolio_name", "as_of_date"]
HOLDING_KEY = [*SNAPSHOT_KEY, "ticker"]

KPI_COLUMNS = [
    "cumulative_return",
    "vol_21d_ann",
    "vol_63d_ann",
    "drawdown",
    "max_drawdown_to_date",
    "beta_63d",
]
