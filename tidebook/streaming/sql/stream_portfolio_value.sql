-- uses: portfolio_value_daily
SELECT * EXCLUDE (holding_count) FROM portfolio_value_daily
