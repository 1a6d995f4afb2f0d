-- uses: usable_holdings, calendar_aligned_prices
SELECT
    portfolio_name, as_of_date, trade_date, sum(quantity * adj_close) AS portfolio_value,
    (count(*) FILTER (is_filled))::INT AS stale_holdings,
    sum(if(is_filled, quantity * adj_close, 0)) / sum(quantity * adj_close) AS stale_share
FROM usable_holdings JOIN calendar_aligned_prices USING (ticker)
GROUP BY portfolio_name, as_of_date, trade_date, holding_count
HAVING count(*) = holding_count
