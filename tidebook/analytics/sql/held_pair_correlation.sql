-- uses: usable_holdings, security_returns
WITH pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS snapshots
    FROM usable_holdings a JOIN usable_holdings b USING (portfolio_name, as_of_date)
    WHERE a.ticker < b.ticker
    GROUP BY 1, 2
)
SELECT
    ticker_a, ticker_b, snapshots, count(*)::INT AS common_days,
    CASE
        WHEN least(stddev_samp(a.daily_return), stddev_samp(b.daily_return)) >= 1e-12
        THEN corr(a.daily_return, b.daily_return)
    END AS correlation,
    covar_samp(a.daily_return, b.daily_return) * 252 AS covariance_ann
FROM pairs
JOIN security_returns a ON a.ticker = ticker_a
JOIN security_returns b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
GROUP BY ticker_a, ticker_b, snapshots
HAVING count(*) >= 63
