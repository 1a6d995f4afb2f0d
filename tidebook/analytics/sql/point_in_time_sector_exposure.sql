-- uses: valued_positions, sector_history
SELECT
    portfolio_name, as_of_date, trade_date, coalesce(h.sector, 'Unknown') AS sector,
    count(*)::INT AS holding_count, sum(position_value) AS sector_value,
    100 * sum(position_value) / max(portfolio_value) AS exposure_pct
FROM valued_positions p
LEFT JOIN sector_history h
    ON h.ticker = p.ticker AND trade_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY 1, 2, 3, 4
