-- uses: valid_bars
SELECT *
FROM valid_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY adj_close DESC, bar_id DESC) = 1
