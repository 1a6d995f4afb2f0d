-- uses: requested_ranges
SELECT * FROM requested_ranges WHERE run_mode = 'backfill'
UNION ALL
SELECT run_id, run_mode, ticker, start_date + step::INT, start_date + step::INT
FROM (SELECT *, unnest(range(end_date - start_date + 1)) AS step FROM requested_ranges)
WHERE run_mode = 'daily'
