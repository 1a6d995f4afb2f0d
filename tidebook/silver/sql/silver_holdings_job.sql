-- uses: silver_holdings
SELECT *, 'portfolio_csv' AS source, TIMESTAMPTZ '2024-07-16 00:00:00+00' AS ingested_at
FROM silver_holdings
