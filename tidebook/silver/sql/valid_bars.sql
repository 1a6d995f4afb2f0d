-- uses: typed_bars
SELECT *
FROM typed_bars
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND adj_close IS NOT NULL
