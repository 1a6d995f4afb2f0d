-- uses: valued_positions
WITH gains AS (
    SELECT
        portfolio_name, as_of_date, ticker,
        quantity * (arg_max(adj_close, trade_date) - arg_min(adj_close, trade_date)) AS gain,
        gain / arg_min(portfolio_value, trade_date) AS contribution
    FROM valued_positions
    GROUP BY portfolio_name, as_of_date, ticker, quantity
)
SELECT
    portfolio_name, as_of_date, if(gain > 0, 'best', 'worst') AS side,
    (row_number() OVER w)::INT AS place, ticker, gain, contribution
FROM gains
WHERE gain != 0
WINDOW w AS (PARTITION BY portfolio_name, as_of_date, gain > 0 ORDER BY abs(gain) DESC, ticker)
QUALIFY place <= 3
