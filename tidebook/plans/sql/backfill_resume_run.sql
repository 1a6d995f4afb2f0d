-- uses: valid_bars
SELECT *, if(row_number() OVER (ORDER BY month_start) <= 3, 1, 2) AS run_number
FROM (
    SELECT
        date_trunc('month', trade_date)::DATE AS month_start, count(*) AS valid_bars,
        count(DISTINCT (ticker, trade_date)) AS silver_rows, count(DISTINCT ticker) AS tickers,
        count(DISTINCT trade_date)::INT AS trading_dates
    FROM valid_bars
    GROUP BY 1
)
