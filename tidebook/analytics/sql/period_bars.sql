-- uses: usable_prices
WITH bars AS (
    SELECT
        ticker, period, date_trunc(period, trade_date)::DATE AS period_start,
        count(*)::INT AS priced_days,
        arg_min(open, trade_date) FILTER (NOT isnan(open)) AS open,
        max(high) FILTER (NOT isnan(high)) AS high,
        min(low) FILTER (NOT isnan(low)) AS low,
        arg_max(close, trade_date) FILTER (NOT isnan(close)) AS close,
        arg_max(adj_close, trade_date) AS adj_close,
        (sum(volume) FILTER (volume >= 0))::BIGINT AS volume
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM usable_prices)
    GROUP BY 1, 2, 3
)
SELECT
    *,
    adj_close / lag(adj_close) OVER (PARTITION BY ticker, period ORDER BY period_start) - 1
        AS period_return
FROM bars
