-- uses: silver_holdings
SELECT
    (row_number() OVER (ORDER BY portfolio_name, as_of_date))::INT AS portfolio_id,
    portfolio_name, as_of_date
FROM silver_holdings
GROUP BY portfolio_name, as_of_date
