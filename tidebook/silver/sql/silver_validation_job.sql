-- uses: silver_prices
SELECT
    'coverage' AS check_name, 1::BIGINT AS row_no, NULL::VARCHAR AS ticker,
    NULL::DATE AS trade_date, NULL::DOUBLE AS adj_close,
    min(s.trade_date) AS min_dt, max(s.trade_date) AS max_dt, count(*) AS total_rows
FROM silver_prices s
UNION ALL
SELECT
    'one_day', row_number() OVER (ORDER BY ticker),
    ticker, trade_date, adj_close, NULL, NULL, NULL
FROM silver_prices
WHERE trade_date = DATE '2024-01-10'
UNION ALL
SELECT
    'benchmark_latest', row_number() OVER (ORDER BY trade_date DESC) AS row_no,
    ticker, trade_date, adj_close, NULL, NULL, NULL
FROM silver_prices
WHERE ticker = 'SPY'
QUALIFY row_no <= 5
