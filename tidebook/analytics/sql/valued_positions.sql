-- uses: usable_holdings, usable_prices
SELECT
    portfolio_name, as_of_date, trade_date, ticker, quantity, adj_close,
    quantity * adj_close AS position_value, sum(quantity * adj_close) OVER w AS portfolio_value
FROM usable_holdings JOIN usable_prices USING (ticker)
WHERE trade_date >= as_of_date
WINDOW w AS (PARTITION BY portfolio_name, as_of_date, trade_date)
QUALIFY count(*) OVER w = holding_count
