-- uses: security_risk_daily
SELECT
    ticker, count(*)::INT AS priced_days, max(trade_date) AS last_date,
    arg_max(adj_close, trade_date) AS last_price,
    first(trade_date ORDER BY adj_close DESC, trade_date) AS peak_date,
    max(adj_close) AS peak_price,
    arg_max(r.drawdown, trade_date) AS drawdown, min(r.drawdown) AS max_drawdown
FROM security_risk_daily r
GROUP BY ticker
