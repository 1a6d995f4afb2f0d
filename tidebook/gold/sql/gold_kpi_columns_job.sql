-- uses: gold_performance_job
SELECT * FROM gold_performance_job WHERE trade_date >= DATE '2024-01-10'
UNION ALL BY NAME
SELECT portfolio_id, date_id, trade_date, portfolio_value, daily_return
FROM gold_performance_job
WHERE trade_date < DATE '2024-01-10'
