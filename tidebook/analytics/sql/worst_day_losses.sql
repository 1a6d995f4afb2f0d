-- uses: security_returns, valued_positions
WITH shocks AS (
    SELECT
        trade_date AS shock_date, daily_return AS benchmark_return,
        (row_number() OVER (ORDER BY daily_return, trade_date))::INT AS shock_rank
    FROM security_returns
    WHERE ticker = 'SPY'
), latest AS (
    SELECT *
    FROM valued_positions
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY portfolio_name, as_of_date)
)
SELECT
    portfolio_name, as_of_date, shock_date, shock_rank, benchmark_return,
    sum(position_value * coalesce(daily_return, benchmark_return)) AS profit,
    profit / max(portfolio_value) AS profit_share,
    (count(*) - count(daily_return))::INT AS proxied_holdings
FROM latest
JOIN shocks ON shock_rank <= 10
LEFT JOIN security_returns r ON r.ticker = latest.ticker AND r.trade_date = shock_date
GROUP BY portfolio_name, as_of_date, shock_date, shock_rank, benchmark_return
