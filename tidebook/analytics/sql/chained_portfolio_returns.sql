-- uses: carried_snapshot_values
WITH in_force AS (
    SELECT portfolio_name, trade_date, max(as_of_date) AS as_of_date
    FROM (SELECT DISTINCT portfolio_name, as_of_date FROM usable_holdings)
    JOIN dim_date ON as_of_date < trade_date
    GROUP BY portfolio_name, trade_date
), steps AS (
    SELECT *, portfolio_value / lag(portfolio_value) OVER w - 1 AS daily_return
    FROM carried_snapshot_values
    WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
)
SELECT
    portfolio_name, trade_date, as_of_date, portfolio_value, daily_return,
    product(1 + daily_return) OVER (PARTITION BY portfolio_name ORDER BY trade_date) - 1
        AS cumulative_return
FROM in_force JOIN steps USING (portfolio_name, as_of_date, trade_date)
WHERE daily_return IS NOT NULL
