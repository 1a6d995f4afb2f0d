-- uses: silver_prices
SELECT silver_prices.*, bar_id FROM silver_prices JOIN winning_bars USING (ticker, trade_date)
