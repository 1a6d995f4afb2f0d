-- uses: planned_requests
SELECT
    start_date AS partition_date, ticker, body AS payload,
    'tiingo' AS source, '/tiingo/daily/{ticker}/prices' AS endpoint,
    start_date AS requested_start_date, end_date AS requested_end_date,
    strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS ingested_at_utc
FROM planned_requests JOIN feed_responses USING (run_id, ticker, start_date, end_date)
WHERE run_mode = 'daily' AND http_status = 200 AND body IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY start_date, ticker ORDER BY fetched_at DESC, response_id DESC
) = 1
