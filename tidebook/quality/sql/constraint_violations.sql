-- uses: silver_prices, silver_holdings
WITH checked (layer, dataset, name, day, ticker, value) AS (
    SELECT 'raw', 'prices', '', trade_date, ticker, adj_close FROM typed_bars
    UNION ALL SELECT 'silver', 'prices', '', trade_date, ticker, adj_close FROM silver_prices
    UNION ALL
    SELECT 'raw', 'holdings', portfolio_name, as_of_date, ticker, quantity FROM typed_lines
    UNION ALL
    SELECT 'silver', 'holdings', portfolio_name, as_of_date, ticker, quantity FROM silver_holdings
), counts AS (
    SELECT
        layer, dataset, count(checked.layer) AS rows_checked,
        rows_checked - count(ticker) AS null_ticker,
        rows_checked - count(day) AS null_date,
        rows_checked - count(value) AS null_value,
        rows_checked - count(name) AS null_name,
        count(*) FILTER (strlen(ticker) > 20) AS long_ticker,
        count(*) FILTER (strlen(name) > 100) AS long_name,
        count(name || day || ticker) - count(DISTINCT name || day || ticker) AS duplicate_key
    FROM (
        VALUES ('raw', 'prices'), ('raw', 'holdings'), ('silver', 'prices'), ('silver', 'holdings')
    ) AS reported (layer, dataset)
    LEFT JOIN checked USING (layer, dataset)
    GROUP BY layer, dataset
)
SELECT layer, dataset, rule, violations, rows_checked
FROM counts UNPIVOT (
    violations FOR rule IN (
        null_ticker, null_date, null_value, null_name, long_ticker, long_name, duplicate_key
    )
)
WHERE dataset = 'holdings' OR rule NOT IN ('null_name', 'long_name')
