-- uses: valid_bars, valid_lines, restate_silver_prices
WITH seen AS (
    SELECT
        'silver_market_price_daily' AS table_name, trade_date AS partition_date,
        true AS before, false AS after
    FROM valid_bars
    WHERE landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY ticker, trade_date
    UNION ALL
    SELECT 'silver_market_price_daily', trade_date, false, true FROM restate_silver_prices
    UNION ALL
    SELECT
        'portfolio_holdings', as_of_date,
        min(uploaded_at) < TIMESTAMPTZ '2024-04-01 00:00:00+00', true
    FROM valid_lines
    GROUP BY portfolio_name, as_of_date, ticker
)
SELECT
    table_name, partition_date,
    count(*) FILTER (before) AS rows_before, count(*) FILTER (after) AS rows_after
FROM seen
GROUP BY table_name, partition_date
