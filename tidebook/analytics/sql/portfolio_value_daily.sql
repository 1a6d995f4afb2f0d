-- uses: valued_positions
SELECT *, portfolio_value / lag(portfolio_value) OVER w - 1 AS daily_return
FROM (
    SELECT
        portfolio_name, as_of_date, trade_date, count(*)::INT AS holding_count,
        sum(position_value) AS portfolio_value
    FROM valued_positions
    GROUP BY portfolio_name, as_of_date, trade_date
)
WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
