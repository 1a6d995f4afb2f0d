-- uses: usable_prices
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticker ORDER BY trade_date)
            - row_number() OVER (PARTITION BY ticker, adj_close ORDER BY trade_date) AS island,
        max(trade_date) OVER (PARTITION BY ticker) AS last_date
    FROM usable_prices
)
SELECT
    ticker, min(trade_date) AS span_start, max(trade_date) AS span_end,
    count(*)::INT AS priced_days, adj_close,
    (count(*) FILTER (volume = 0))::INT AS zero_volume_days,
    max(trade_date) = last_date AS is_ongoing
FROM islands
GROUP BY ticker, adj_close, island, last_date
HAVING count(*) >= 5
