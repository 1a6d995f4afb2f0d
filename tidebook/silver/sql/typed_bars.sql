SELECT
    *,
    try_cast(regexp_extract(bar_date, '^ *(\d{4}-\d{2}-\d{2})([T ]|$)', 1) AS DATE) AS trade_date
FROM price_bars
