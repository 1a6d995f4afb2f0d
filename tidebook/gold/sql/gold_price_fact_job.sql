-- uses: silver_prices_job
SELECT trade_date, * EXCLUDE (trade_date) FROM silver_prices_job
