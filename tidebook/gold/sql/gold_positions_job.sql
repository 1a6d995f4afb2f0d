-- uses: valued_positions, dim_security, dim_date, dim_portfolio
SELECT portfolio_id, security_id, date_id, as_of_date, quantity, adj_close, position_value
FROM valued_positions
JOIN dim_portfolio USING (portfolio_name, as_of_date)
JOIN dim_security USING (ticker)
JOIN dim_date USING (trade_date)
