-- uses: dim_security, clean_profiles
SELECT
    security_id, ticker, issuer_name, coalesce(sector, 'Unknown') AS sector,
    coalesce(industry, 'Unknown') AS industry, ticker = 'SPY' AS is_benchmark
FROM dim_security LEFT JOIN clean_profiles USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY valid_from DESC, profile_id DESC) = 1
