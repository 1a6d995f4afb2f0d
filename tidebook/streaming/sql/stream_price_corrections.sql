-- uses: latest_corrections, silver_prices
SELECT
    ticker, trade_date, corrections, correction_id, received_at, s.adj_close AS original_adj_close,
    c.adj_close, c.adj_close IS NULL AS is_withdrawn
FROM latest_corrections c LEFT JOIN silver_prices s USING (ticker, trade_date)
