-- uses: checked_runs
SELECT run_id, run_mode, unnest(list_distinct(tickers)) AS ticker, start_date, end_date
FROM checked_runs
WHERE verdict = 'accepted'
