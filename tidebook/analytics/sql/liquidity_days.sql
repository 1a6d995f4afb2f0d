-- uses: latest_holdings, usable_prices
WITH recent AS (
    SELECT *
    FROM usable_prices
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 21
), volumes AS (
    SELECT ticker, avg(adj_volume) FILTER (adj_volume >= 0) AS mean_volume
    FROM recent
    GROUP BY ticker
)
SELECT
    portfolio_name, as_of_date, ticker, quantity, mean_volume,
    quantity / nullif(mean_volume, 0) AS days_of_volume,
    sum(quantity) OVER (PARTITION BY ticker) / nullif(mean_volume, 0) AS crowd_days_of_volume
FROM latest_holdings LEFT JOIN volumes USING (ticker)
