-- uses: portfolio_drawdowns
WITH days AS (
    SELECT
        *, lag(trade_date) OVER w AS day_before, lead(trade_date) OVER w AS day_after,
        count(*) FILTER (drawdown >= -1e-9) OVER w AS episode
    FROM portfolio_drawdowns
    WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
), under_water AS (
    SELECT *, min(drawdown) OVER (PARTITION BY portfolio_name, as_of_date, episode) AS depth
    FROM days
    WHERE drawdown < -1e-9
)
SELECT
    portfolio_name, as_of_date, min(day_before) AS peak_date,
    min(trade_date) FILTER (drawdown - depth <= 1e-12) AS trough_date,
    first(day_after ORDER BY trade_date DESC) AS recovery_date, depth,
    count(*)::INT AS underwater_days
FROM under_water
GROUP BY portfolio_name, as_of_date, episode, depth
