-- uses: portfolio_value_daily
WITH variances AS (
    SELECT
        *,
        list_reduce(list(daily_return ^ 2) OVER w, lambda v, square: 0.94 * v + 0.06 * square)
            AS variance
    FROM portfolio_value_daily
    WHERE daily_return IS NOT NULL
    WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
)
SELECT
    portfolio_name, as_of_date, trade_date, sqrt(252 * variance) AS ewma_vol_ann,
    if(sqrt(lag(variance) OVER w) >= 1e-9, daily_return / sqrt(lag(variance) OVER w), NULL) AS shock
FROM variances
WINDOW w AS (PARTITION BY portfolio_name, as_of_date ORDER BY trade_date)
