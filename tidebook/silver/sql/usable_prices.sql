-- uses: silver_prices
SELECT * FROM silver_prices WHERE isfinite(adj_close) AND adj_close > 0
