WITH cleaned AS (
    SELECT
        run_id, run_mode,
        [
            upper(regexp_replace(piece, '^[\s\v]+|[\s\v]+$', '', 'g'))
            FOR piece IN string_split(
                coalesce(nullif(tickers, ''), if(run_mode = 'daily', 'SPY', '')), ','
            )
            IF NOT regexp_full_match(piece, '[\s\v]*')
        ] AS tickers,
        try_cast(regexp_extract(start_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS start_date,
        try_cast(regexp_extract(end_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS end_date
    FROM ingest_runs
)
SELECT
    *,
    CASE
        WHEN run_mode NOT IN ('backfill', 'daily') THEN 'bad_mode'
        WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
        WHEN end_date < start_date THEN 'end_before_start'
        WHEN len(tickers) = 0 THEN 'no_tickers'
        WHEN run_mode = 'backfill' AND NOT list_contains(tickers, 'SPY') THEN 'no_benchmark'
        ELSE 'accepted'
    END AS verdict
FROM cleaned
