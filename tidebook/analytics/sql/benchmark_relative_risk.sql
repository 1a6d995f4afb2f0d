-- uses: benchmark_comparison
SELECT
    portfolio_name, as_of_date, count(*)::INT AS paired_days,
    CASE WHEN stddev_samp(b) >= 1e-9 THEN covar_samp(r, b) / var_samp(b) END AS beta,
    252 * (avg(r) - beta * avg(b)) AS alpha_ann,
    CASE WHEN least(stddev_samp(r), stddev_samp(b)) >= 1e-9 THEN corr(r, b) END AS correlation,
    stddev_samp(r - b) * sqrt(252) AS tracking_error,
    CASE WHEN tracking_error >= 1e-9 THEN 252 * avg(r - b) / tracking_error END
        AS information_ratio,
    avg(r) FILTER (b > 0) / avg(b) FILTER (b > 0) AS up_capture,
    avg(r) FILTER (b < 0) / avg(b) FILTER (b < 0) AS down_capture
FROM (SELECT *, daily_return AS r, benchmark_return AS b FROM benchmark_comparison)
WHERE excess_return IS NOT NULL
GROUP BY portfolio_name, as_of_date
HAVING count(*) >= 21
