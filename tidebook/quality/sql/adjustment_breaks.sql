-- uses: winning_bars
SELECT
    ticker, trade_date, lag(trade_date) OVER w AS previous_date,
    adj_close / lag(adj_close) OVER w AS adjusted_ratio,
    (close_price + if(isfinite(div_cash) AND div_cash > 0, div_cash, 0))
        * if(isfinite(split_factor) AND split_factor > 0, split_factor, 1)
        / lag(close_price) OVER w AS implied_ratio
FROM winning_bars
WHERE isfinite(adj_close) AND adj_close > 0 AND isfinite(close_price) AND close_price > 0
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY abs(adjusted_ratio / implied_ratio - 1) > 0.02
