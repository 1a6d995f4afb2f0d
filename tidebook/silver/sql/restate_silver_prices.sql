-- uses: silver_prices, latest_corrections
SELECT *, 'kept' AS origin, NULL::BIGINT AS correction_id
FROM silver_prices ANTI JOIN latest_corrections USING (ticker, trade_date)
UNION ALL
SELECT
    c.ticker, c.trade_date, open_price, high_price, low_price, close_price, c.adj_close, c.volume,
    c.adj_volume, if(s.adj_close IS NULL, 'inserted', 'replaced'), correction_id
FROM latest_corrections c LEFT JOIN silver_prices s USING (ticker, trade_date)
WHERE c.adj_close IS NOT NULL
