-- uses: usable_prices
SELECT
    ticker, trade_date,
    adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
FROM usable_prices
QUALIFY daily_return IS NOT NULL
