-- uses: requested_ranges, silver_prices
SELECT run_id, ticker, trade_date, adj_close, volume
FROM requested_ranges JOIN silver_prices USING (ticker)
WHERE trade_date BETWEEN start_date AND end_date
