-- uses: usable_holdings, usable_prices, restate_silver_prices
WITH prices AS (
    SELECT ticker, trade_date, old.adj_close AS before, new.adj_close AS after
    FROM usable_prices old
    FULL JOIN (FROM restate_silver_prices WHERE isfinite(adj_close) AND adj_close > 0) new
        USING (ticker, trade_date)
), days AS (
    SELECT
        portfolio_name, as_of_date, trade_date,
        (count(*) FILTER (before IS DISTINCT FROM after))::INT AS changed_holdings,
        if(count(before) = max(holding_count), sum(quantity * before), NULL) AS value_before,
        if(count(after) = max(holding_count), sum(quantity * after), NULL) AS value_after,
        sum(quantity * (after - before)) AS change
    FROM usable_holdings JOIN prices USING (ticker)
    WHERE trade_date >= as_of_date
    GROUP BY portfolio_name, as_of_date, trade_date
)
SELECT
    portfolio_name, as_of_date, trade_date,
    if(value_before IS NULL, 'added', if(value_after IS NULL, 'removed', 'revalued')) AS effect,
    changed_holdings, value_before, value_after,
    if(effect = 'revalued', change, NULL) AS value_change,
    value_change / value_before AS relative_change
FROM days
WHERE changed_holdings > 0 AND coalesce(value_before, value_after) IS NOT NULL
