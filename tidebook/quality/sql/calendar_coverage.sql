-- uses: silver_prices
WITH spans AS (
    SELECT min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM silver_prices
    GROUP BY ticker
), days AS (
    SELECT
        calendar_date, is_open,
        (SELECT count(*) FROM silver_prices WHERE trade_date = calendar_date) AS priced_tickers,
        (
            SELECT count(*)
            FROM spans
            WHERE is_open AND calendar_date BETWEEN first_date AND last_date
        ) AS expected_tickers
    FROM market_calendar
    WHERE calendar_date BETWEEN (SELECT min(first_date) FROM spans)
        AND (SELECT max(last_date) FROM spans)
)
SELECT
    *,
    CASE
        WHEN NOT is_open THEN if(priced_tickers > 0, 'priced_while_closed', 'closed')
        WHEN priced_tickers = 0 THEN 'outage'
        WHEN priced_tickers < expected_tickers THEN 'partial'
        ELSE 'complete'
    END AS status
FROM days
