-- uses: usable_holdings, calendar_aligned_prices, security_sectors
WITH in_force AS (
    SELECT portfolio_name, trade_date, max(as_of_date) AS as_of_date
    FROM (SELECT DISTINCT portfolio_name, as_of_date FROM usable_holdings)
    JOIN dim_date ON as_of_date <= trade_date
    GROUP BY portfolio_name, trade_date
), totals AS (
    SELECT
        trade_date, sector, industry, ticker, sum(quantity * adj_close) AS market_value,
        count(DISTINCT portfolio_name) AS portfolios
    FROM in_force
    JOIN usable_holdings USING (portfolio_name, as_of_date)
    JOIN calendar_aligned_prices USING (ticker, trade_date)
    JOIN security_sectors USING (ticker)
    GROUP BY trade_date, ROLLUP (sector, industry, ticker)
)
SELECT
    trade_date,
    CASE
        WHEN t.sector IS NULL THEN 'total'
        WHEN t.industry IS NULL THEN 'sector'
        WHEN t.ticker IS NULL THEN 'industry'
        ELSE 'ticker'
    END AS level,
    coalesce(t.sector, 'ALL') AS sector, coalesce(t.industry, 'ALL') AS industry,
    coalesce(t.ticker, 'ALL') AS ticker, market_value, portfolios,
    100 * market_value / max(market_value) FILTER (t.sector IS NULL) OVER (PARTITION BY trade_date)
        AS exposure_pct
FROM totals t
