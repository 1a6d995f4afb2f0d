-- uses: parsed_responses
SELECT
    run_id, response_id, bar_no::INT AS bar_no, ticker, left(bar ->> 'date', 10) AS partition_date,
    try_cast(bar ->> 'adjClose' AS DOUBLE) AS adj_close,
    trunc(try_cast(bar ->> 'volume' AS DOUBLE))::BIGINT AS volume,
    fetched_at, bar
FROM (SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_no FROM parsed_responses)
WHERE json_type(bar, '$.date') = 'VARCHAR' AND length(bar ->> 'date') >= 10
