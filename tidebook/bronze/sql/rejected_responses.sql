-- uses: parsed_responses
SELECT
    response_id, run_id, ticker,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status IN (500, 502, 503, 504) THEN 'server_error'
        WHEN http_status != 200 THEN 'other_status'
        ELSE 'bad_body'
    END AS reason,
    left(body, 500) AS detail,
    EXISTS (
        SELECT 1
        FROM parsed_responses good
        WHERE good.bars IS NOT NULL AND good.fetched_at > bad.fetched_at
            AND good.run_id = bad.run_id AND good.ticker = bad.ticker
            AND good.start_date = bad.start_date AND good.end_date = bad.end_date
    ) AS recovered
FROM parsed_responses bad
WHERE bars IS NULL
