-- uses: silver_holdings
SELECT
    portfolio_name, as_of_date, ticker, quantity,
    count(*) OVER (PARTITION BY portfolio_name, as_of_date) AS holding_count
FROM silver_holdings
WHERE isfinite(quantity)
