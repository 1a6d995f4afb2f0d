-- uses: portfolio_value_daily
WITH samples AS (
    SELECT
        *, lag(portfolio_value) OVER w AS previous_value,
        list_sort(list(daily_return) OVER (w ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM portfolio_value_daily
    WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
)
SELECT
    portfolio_name, as_of_date, trade_date, daily_return, -earlier[4] AS var_95,
    -list_avg(earlier[1:4]) AS shortfall_95, var_95 * previous_value AS var_amount,
    -daily_return - var_95 > 1e-12 AS is_breach
FROM samples
WHERE list_count(earlier) = 63
