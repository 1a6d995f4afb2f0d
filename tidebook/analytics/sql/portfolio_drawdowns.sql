-- uses: portfolio_value_daily
SELECT *, portfolio_value / max(portfolio_value) OVER w - 1 AS drawdown
FROM portfolio_value_daily
WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
