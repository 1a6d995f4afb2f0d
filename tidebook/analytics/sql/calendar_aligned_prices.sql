-- uses: usable_prices, dim_date
WITH quotes AS (
    SELECT *, lead(date_id) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_id
    FROM usable_prices JOIN dim_date USING (trade_date)
)
SELECT
    ticker, d.trade_date, adj_close, q.trade_date AS price_date, d.date_id > q.date_id AS is_filled,
    d.date_id - q.date_id AS age_days
FROM quotes q
JOIN dim_date d ON d.date_id >= q.date_id AND d.date_id < coalesce(next_id, 2147483647)
