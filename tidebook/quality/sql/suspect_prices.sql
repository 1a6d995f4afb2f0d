-- uses: usable_prices
SELECT ticker, trade_date, 'unusable_price' AS rule, adj_close
FROM silver_prices ANTI JOIN usable_prices USING (ticker, trade_date)
UNION ALL
SELECT ticker, trade_date, 'odd_ticker', adj_close
FROM silver_prices
WHERE ticker = '' OR ticker != upper(trim(ticker, ' '))
UNION ALL
SELECT ticker, trade_date, 'bad_range', adj_close
FROM silver_prices
WHERE len([x FOR x IN [low, open, close] IF high < x AND NOT isnan(x)]) > 0
    OR (NOT isnan(low) AND (low > open OR low > close))
UNION ALL
SELECT ticker, trade_date, 'negative_volume', adj_close
FROM silver_prices
WHERE volume < 0 OR adj_volume < 0
UNION ALL
SELECT ticker, trade_date, 'spike', adj_close
FROM usable_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY (adj_close > 2 * lag(adj_close) OVER w AND adj_close > 2 * lead(adj_close) OVER w)
    OR (2 * adj_close < lag(adj_close) OVER w AND 2 * adj_close < lead(adj_close) OVER w)
