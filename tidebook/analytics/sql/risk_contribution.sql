-- uses: contribution_to_return, portfolio_value_daily
WITH recent AS (
    SELECT *
    FROM portfolio_value_daily
    QUALIFY row_number()
        OVER (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date DESC) <= 63
)
SELECT
    portfolio_name, as_of_date, ticker, max(r.trade_date) AS trade_date,
    arg_max(c.weight, r.trade_date) AS weight,
    CASE
        WHEN stddev_samp(daily_return) * sqrt(252) >= 1e-9
        THEN covar_samp(contribution, daily_return) / var_samp(daily_return)
    END AS risk_share,
    risk_share * stddev_samp(daily_return) * sqrt(252) AS vol_contribution
FROM recent r JOIN contribution_to_return c USING (portfolio_name, as_of_date, trade_date)
GROUP BY portfolio_name, as_of_date, ticker
HAVING count(daily_return) = 63
