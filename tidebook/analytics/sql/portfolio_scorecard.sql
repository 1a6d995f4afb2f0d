-- uses: portfolio_drawdowns
SELECT
    portfolio_name, as_of_date, min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(*)::INT AS valued_days, arg_max(portfolio_value, trade_date) AS last_value,
    arg_max(portfolio_value, trade_date) / arg_min(portfolio_value, trade_date) - 1 AS total_return,
    min(drawdown) AS max_drawdown, max(daily_return) AS best_day, min(daily_return) AS worst_day,
    stddev_samp(daily_return) * sqrt(252) AS vol_ann,
    CASE WHEN vol_ann >= 1e-9 THEN avg(daily_return) * 252 / vol_ann END AS sharpe
FROM portfolio_drawdowns
GROUP BY portfolio_name, as_of_date
