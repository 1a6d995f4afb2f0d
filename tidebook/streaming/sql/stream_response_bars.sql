-- uses: response_bars
SELECT * EXCLUDE (run_id, bar) FROM response_bars
