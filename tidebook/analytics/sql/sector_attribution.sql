-- uses: sector_performance, benchmark_comparison, sector_index_returns
WITH days AS (
    SELECT
        portfolio_name, as_of_date, trade_date, sector, sector_return AS r, benchmark_return AS b,
        lag(exposure_pct) OVER w / 100 AS weight, lag(trade_date) OVER w AS previous_date
    FROM sector_performance
    JOIN sector_exposure USING (portfolio_name, as_of_date, trade_date, sector)
    JOIN benchmark_comparison USING (portfolio_name, as_of_date, trade_date)
    WINDOW w AS (PARTITION BY portfolio_name, as_of_date, sector ORDER BY trade_date)
), indexed AS (
    SELECT d.*, coalesce(later.index_level / earlier.index_level - 1, b) AS s
    FROM days d
    LEFT JOIN sector_index_returns later
        ON later.sector = d.sector AND later.trade_date = d.trade_date
    LEFT JOIN sector_index_returns earlier
        ON earlier.sector = d.sector AND earlier.trade_date = previous_date
    WHERE b IS NOT NULL
)
SELECT
    portfolio_name, as_of_date, date_trunc('month', trade_date)::DATE AS month_start, sector,
    count(*)::INT AS return_days, avg(weight) AS mean_weight,
    sum(weight * (s - b)) AS allocation, sum(weight * (r - s)) AS selection
FROM indexed
GROUP BY 1, 2, 3, 4
