WITH deliveries AS (
    SELECT DISTINCT
        bar_id, ticker, landed_at,
        CASE WHEN length(bar_date) >= 10 THEN left(bar_date, 10) || ticker END AS object
    FROM price_bars
)
SELECT
    CASE WHEN grouping(d.ticker) = 1 THEN 'total' WHEN d.ticker IS NULL THEN 'no_ticker'
        ELSE 'ticker' END AS level,
    coalesce(d.ticker, 'ALL') AS ticker,
    count(*) AS records, count(DISTINCT object) AS objects,
    count(object) - count(DISTINCT object) AS overwrites, max(landed_at) AS last_landed_at
FROM deliveries d
GROUP BY ROLLUP (d.ticker)
