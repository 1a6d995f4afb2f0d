-- uses: portfolio_value_daily
SELECT
    portfolio_name, as_of_date, trade_date, daily_return, adj_close AS benchmark_close,
    adj_close / lag(adj_close) OVER w - 1 AS benchmark_return,
    daily_return - benchmark_return AS excess_return,
    portfolio_value / first_value(portfolio_value) OVER w - 1 AS cumulative_return,
    adj_close / first_value(adj_close) OVER w - 1 AS benchmark_cumulative,
    cumulative_return - benchmark_cumulative AS cumulative_excess
FROM portfolio_value_daily
LEFT JOIN (SELECT * FROM usable_prices WHERE ticker = 'SPY') USING (trade_date)
WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
