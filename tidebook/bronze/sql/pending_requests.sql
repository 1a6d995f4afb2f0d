-- uses: planned_requests, parsed_responses
SELECT
    run_id, ticker, start_date, end_date, count(response_id) AS attempts,
    first(http_status ORDER BY fetched_at DESC, response_id DESC) AS last_status
FROM planned_requests LEFT JOIN parsed_responses USING (run_id, ticker, start_date, end_date)
GROUP BY run_id, ticker, start_date, end_date
HAVING count(*) FILTER (
    http_status = 200 AND body IS NOT NULL AND (run_mode = 'daily' OR bars IS NOT NULL)
) = 0
