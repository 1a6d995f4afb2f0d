-- uses: usable_holdings, usable_prices, dim_date
WITH held AS (
    SELECT ticker, trade_date, count(*) AS snapshots
    FROM usable_holdings JOIN dim_date ON trade_date >= as_of_date
    GROUP BY ticker, trade_date
)
SELECT
    h.ticker, h.trade_date, if(s.adj_close IS NULL, 'absent', 'unusable') AS reason, snapshots,
    u.trade_date AS last_priced_date
FROM held h
LEFT JOIN silver_prices s ON s.ticker = h.ticker AND s.trade_date = h.trade_date
ASOF LEFT JOIN usable_prices u ON u.ticker = h.ticker AND h.trade_date >= u.trade_date
WHERE u.trade_date IS DISTINCT FROM h.trade_date
