-- uses: valid_lines
SELECT
    portfolio_name, ticker, as_of_date, max(quantity) AS quantity,
    max(uploaded_at) AS last_uploaded_at
FROM valid_lines
GROUP BY portfolio_name, ticker, as_of_date
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY portfolio_name)
