-- uses: usable_holdings
WITH steps AS (
    SELECT portfolio_name, as_of_date, lag(as_of_date) OVER w AS previous_as_of_date
    FROM usable_holdings
    GROUP BY portfolio_name, as_of_date
    WINDOW w AS (PARTITION BY portfolio_name ORDER BY as_of_date)
    QUALIFY previous_as_of_date IS NOT NULL
)
SELECT
    s.portfolio_name, s.as_of_date, ticker, previous_as_of_date,
    sum(if(h.as_of_date = previous_as_of_date, h.quantity, 0)) AS previous_quantity,
    sum(if(h.as_of_date = s.as_of_date, h.quantity, 0)) AS quantity
FROM steps s JOIN usable_holdings h USING (portfolio_name)
WHERE h.as_of_date IN (s.as_of_date, previous_as_of_date)
GROUP BY 1, 2, 3, 4
