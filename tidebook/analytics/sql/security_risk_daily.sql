-- uses: usable_prices
WITH returns AS (
    SELECT
        p.ticker, p.trade_date, p.adj_close,
        p.adj_close / lag(p.adj_close) OVER w - 1 AS r,
        spy.adj_close / lag(spy.adj_close) OVER w - 1 AS b,
        p.adj_close / first_value(p.adj_close) OVER w - 1 AS cumulative_return,
        p.adj_close / max(p.adj_close) OVER w - 1 AS drawdown
    FROM usable_prices p
    LEFT JOIN usable_prices spy ON spy.ticker = 'SPY' AND spy.trade_date = p.trade_date
    WINDOW w AS (PARTITION BY p.ticker ORDER BY p.trade_date)
)
SELECT
    ticker, trade_date, adj_close, r AS daily_return, cumulative_return,
    if(count(r) OVER w21 = 21, stddev_samp(r) OVER w21 * sqrt(252), NULL) AS vol_21d_ann,
    if(count(r) OVER w63 = 63, stddev_samp(r) OVER w63 * sqrt(252), NULL) AS vol_63d_ann,
    drawdown, min(drawdown) OVER (PARTITION BY ticker ORDER BY trade_date) AS max_drawdown_to_date,
    CASE
        WHEN count(r + b) OVER w63 = 63 AND var_samp(b) OVER w63 > 0
        THEN covar_samp(r, b) OVER w63 / var_samp(b) OVER w63
    END AS beta_63d
FROM returns
WINDOW
    w21 AS (PARTITION BY ticker ORDER BY trade_date ROWS 20 PRECEDING),
    w63 AS (PARTITION BY ticker ORDER BY trade_date ROWS 62 PRECEDING)
