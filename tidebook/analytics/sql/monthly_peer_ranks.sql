-- uses: period_returns
SELECT
    period_start AS month_start, portfolio_name, as_of_date, period_return,
    count(*) OVER (PARTITION BY period_start) AS peers,
    rank() OVER (PARTITION BY period_start ORDER BY round(period_return, 9) DESC) AS peer_rank,
    (rank() OVER (PARTITION BY period_start ORDER BY round(period_return, 9)) - 1)
        / nullif(peers - 1, 0) AS percentile
FROM period_returns
WHERE period = 'month' AND return_days >= 15
