-- uses: checked_runs
SELECT
    run_id, coalesce(array_to_string(tickers, ','), '') AS ticker_list,
    start_date, end_date, verdict,
    CASE
        WHEN verdict != 'accepted' THEN 0
        WHEN run_mode = 'backfill' THEN len(tickers)
        ELSE len(tickers) * (end_date - start_date + 1)
    END AS request_count
FROM checked_runs
