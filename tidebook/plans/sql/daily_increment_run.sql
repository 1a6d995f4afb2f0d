-- uses: gold_performance_job
SELECT * FROM gold_performance_job WHERE trade_date = (SELECT max(trade_date) FROM dim_date)
