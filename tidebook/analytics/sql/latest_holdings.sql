-- uses: usable_holdings
SELECT *
FROM usable_holdings
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY portfolio_name)
