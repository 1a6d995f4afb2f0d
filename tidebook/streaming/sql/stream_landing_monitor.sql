-- uses: typed_bars
WITH landings AS (
    SELECT DISTINCT
        bar_id, ticker, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS utc_hour,
        CASE WHEN ticker IS NOT NULL AND adj_close IS NOT NULL THEN utc_hour::DATE - trade_date END
            AS lag_days
    FROM typed_bars
)
SELECT
    utc_hour AT TIME ZONE 'UTC' AS hour_start, count(*) AS bars,
    count(*) - count(lag_days) AS invalid_bars,
    count(lag_days) FILTER (ticker = 'SPY') AS benchmark_bars,
    count(*) FILTER (lag_days > 1) AS late_bars, max(lag_days)::INT AS max_lag_days
FROM landings
GROUP BY utc_hour
