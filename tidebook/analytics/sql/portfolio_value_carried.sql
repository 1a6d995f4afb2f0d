-- uses: carried_snapshot_values
SELECT
    portfolio_name, as_of_date, trade_date, portfolio_value,
    portfolio_value / lag(portfolio_value) OVER w - 1 AS daily_return, stale_holdings, stale_share
FROM carried_snapshot_values
WHERE trade_date >= as_of_date
WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
