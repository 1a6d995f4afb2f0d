-- uses: security_returns, security_sectors
SELECT
    *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM (
    SELECT
        sector, trade_date, count(*) AS members, count(*) FILTER (daily_return > 0) AS advancers,
        count(*) FILTER (daily_return < 0) AS decliners, avg(daily_return) AS mean_return,
        median(daily_return) AS median_return
    FROM security_returns JOIN security_sectors USING (ticker)
    GROUP BY sector, trade_date
)
