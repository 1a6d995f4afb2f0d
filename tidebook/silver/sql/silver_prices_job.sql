-- uses: silver_prices
SELECT *, TIMESTAMPTZ '2024-07-16 00:00:00+00' AS ingested_at_utc, 'tiingo' AS source_system
FROM silver_prices
