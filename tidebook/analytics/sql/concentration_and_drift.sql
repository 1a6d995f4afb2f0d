-- uses: contribution_to_return
WITH weights AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY portfolio_name, as_of_date, trade_date ORDER BY weight DESC)
            AS place,
        first_value(weight) OVER (
            PARTITION BY portfolio_name, as_of_date, ticker ORDER BY trade_date
        ) AS first_weight
    FROM contribution_to_return
)
SELECT
    portfolio_name, as_of_date, trade_date, max(weight) AS top_weight,
    sum(weight) FILTER (place <= 5) AS top5_weight, sum(weight * weight) AS hhi,
    1 / hhi AS effective_holdings, sum(abs(weight - first_weight)) / 2 AS drift
FROM weights
GROUP BY portfolio_name, as_of_date, trade_date
