-- uses: valid_bars
SELECT
    ticker, trade_date, count(DISTINCT bar_id) AS bars, count(DISTINCT adj_close) AS versions,
    min(adj_close) AS lowest_adj_close, max(adj_close) AS kept_adj_close,
    first(adj_close ORDER BY landed_at DESC, bar_id DESC) AS latest_adj_close,
    kept_adj_close = latest_adj_close AS kept_is_latest
FROM valid_bars
GROUP BY ticker, trade_date
HAVING versions > 1
