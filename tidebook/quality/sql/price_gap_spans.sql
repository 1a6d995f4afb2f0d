-- uses: usable_prices
WITH steps AS (
    SELECT
        ticker, lag(trade_date) OVER w AS date_before, trade_date AS date_after,
        lag(adj_close) OVER w AS price_before, adj_close AS price_after
    FROM usable_prices JOIN market_calendar ON calendar_date = trade_date AND is_open
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT
    ticker, min(calendar_date) AS gap_start, max(calendar_date) AS gap_end,
    count(*)::INT AS missing_days, price_before, price_after
FROM steps JOIN market_calendar ON calendar_date > date_before AND calendar_date < date_after
WHERE is_open
GROUP BY ticker, date_after, price_before, price_after
