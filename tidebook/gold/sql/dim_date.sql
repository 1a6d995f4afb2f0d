-- uses: silver_prices
SELECT (row_number() OVER (ORDER BY trade_date))::INT AS date_id, trade_date
FROM silver_prices
GROUP BY trade_date
