-- uses: carried_snapshot_values
WITH starts AS (
    SELECT portfolio_name, as_of_date, min(trade_date) AS start_date, max(trade_date) AS end_date
    FROM (SELECT DISTINCT portfolio_name, as_of_date FROM usable_holdings)
    JOIN dim_date ON trade_date >= as_of_date
    GROUP BY portfolio_name, as_of_date
    HAVING start_date < end_date
), successions AS (
    SELECT *, lag(as_of_date) OVER (PARTITION BY portfolio_name ORDER BY as_of_date) AS replaces
    FROM starts
)
SELECT
    s.portfolio_name, s.as_of_date, start_date, end_date,
    bought.portfolio_value - coalesce(sold.portfolio_value, 0) AS flow,
    held.portfolio_value AS end_value
FROM successions s
LEFT JOIN carried_snapshot_values bought ON bought.portfolio_name = s.portfolio_name
    AND bought.as_of_date = s.as_of_date AND bought.trade_date = start_date
LEFT JOIN carried_snapshot_values sold ON sold.portfolio_name = s.portfolio_name
    AND sold.as_of_date = replaces AND sold.trade_date = start_date
LEFT JOIN carried_snapshot_values held ON held.portfolio_name = s.portfolio_name
    AND held.as_of_date = s.as_of_date AND held.trade_date = end_date
QUALIFY bool_and(bought.portfolio_value IS NOT NULL) OVER (PARTITION BY s.portfolio_name)
