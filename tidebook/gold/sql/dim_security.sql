-- uses: silver_prices
SELECT (row_number() OVER (ORDER BY ticker))::INT AS security_id, ticker
FROM silver_prices
GROUP BY ticker
