-- uses: snapshot_steps, usable_prices
SELECT
    portfolio_name, as_of_date, previous_as_of_date,
    sum(previous_quantity * coalesce(adj_close, 0)) AS previous_value,
    sum(greatest(quantity - previous_quantity, 0) * coalesce(adj_close, 0)) AS bought_value,
    sum(greatest(previous_quantity - quantity, 0) * coalesce(adj_close, 0)) AS sold_value,
    least(bought_value, sold_value) / nullif(previous_value, 0) AS turnover,
    (count(*) - count(adj_close))::INT AS unpriced_tickers
FROM snapshot_steps s
ASOF LEFT JOIN usable_prices p ON p.ticker = s.ticker AND as_of_date >= trade_date
GROUP BY portfolio_name, as_of_date, previous_as_of_date
