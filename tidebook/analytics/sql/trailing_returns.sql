-- uses: portfolio_value_daily
WITH anchors AS (
    SELECT
        *,
        unnest(['1w', '1m', '3m', 'ytd']) AS span,
        unnest([
            trade_date - 7, (trade_date - INTERVAL 1 MONTH)::DATE,
            (trade_date - INTERVAL 3 MONTH)::DATE, make_date(year(trade_date) - 1, 12, 31)
        ]) AS anchor
    FROM portfolio_value_daily
), changes AS (
    SELECT a.*, a.portfolio_value / v.portfolio_value - 1 AS change
    FROM anchors a ASOF LEFT JOIN portfolio_value_daily v
        ON v.portfolio_name = a.portfolio_name AND v.as_of_date = a.as_of_date
        AND a.anchor >= v.trade_date
)
SELECT
    portfolio_name, as_of_date, trade_date,
    max(change) FILTER (span = '1w') AS return_1w, max(change) FILTER (span = '1m') AS return_1m,
    max(change) FILTER (span = '3m') AS return_3m, max(change) FILTER (span = 'ytd') AS return_ytd
FROM changes
GROUP BY portfolio_name, as_of_date, trade_date
