-- uses: portfolio_value_daily
SELECT
    portfolio_name, as_of_date, period, date_trunc(period, trade_date)::DATE AS period_start,
    count(daily_return)::INT AS return_days, product(1 + daily_return) - 1 AS period_return,
    max(trade_date) AS last_date, arg_max(portfolio_value, trade_date) AS end_value
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM portfolio_value_daily)
GROUP BY 1, 2, 3, 4
