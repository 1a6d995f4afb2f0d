"""Column expressions for parsing dates, numbers, tickers and JSON."""
