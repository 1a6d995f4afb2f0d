-- uses: response_bars, checked_runs
SELECT partition_date, ticker, response_id, adj_close, bar::VARCHAR AS bar
FROM response_bars JOIN checked_runs USING (run_id)
WHERE verdict = 'accepted' AND run_mode = 'backfill'
QUALIFY row_number() OVER (
    PARTITION BY partition_date, ticker ORDER BY fetched_at DESC, response_id DESC, bar_no DESC
) = 1
