-- uses: winning_bars
SELECT
    ticker, trade_date, close_price AS close, adj_close,
    1 / coalesce(product(
        if(isfinite(split_factor) AND split_factor > 0, split_factor, 1)
        * (close_price + if(isfinite(div_cash) AND div_cash > 0, div_cash, 0)) / close_price
    ) OVER later, 1) AS adjustment_factor,
    close_price * adjustment_factor AS rebuilt_adj_close,
    if(isfinite(adj_close) AND adj_close > 0, adj_close / rebuilt_adj_close - 1, NULL) AS deviation
FROM winning_bars
WHERE isfinite(close_price) AND close_price > 0
WINDOW later AS (
    PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
