-- uses: silver_prices, payload_folders
WITH elements AS (
    SELECT *, unnest(bars) AS bar, generate_subscripts(bars, 1) AS bar_no
    FROM payload_folders
    WHERE kind = 'payload'
), typed AS (
    SELECT
        ticker,
        try_cast(regexp_extract(bar ->> 'date', '^ *(\d{4}-\d{2}-\d{2})([T ]|$)', 1) AS DATE)
            AS trade_date,
        try_cast(bar ->> 'open' AS DOUBLE) AS open,
        try_cast(bar ->> 'high' AS DOUBLE) AS high,
        try_cast(bar ->> 'low' AS DOUBLE) AS low,
        try_cast(bar ->> 'close' AS DOUBLE) AS close,
        try_cast(bar ->> 'adjClose' AS DOUBLE) AS adj_close,
        trunc(try_cast(bar ->> 'volume' AS DOUBLE))::BIGINT AS volume,
        trunc(try_cast(bar ->> 'adjVolume' AS DOUBLE))::BIGINT AS adj_volume,
        (written_at, file_path, bar_no) AS recency
    FROM elements
), winners AS (
    SELECT * EXCLUDE (recency)
    FROM typed
    WHERE trade_date IS NOT NULL AND adj_close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY recency DESC) = 1
)
SELECT *, 'kept' AS origin FROM silver_prices ANTI JOIN winners USING (ticker, trade_date)
UNION ALL
SELECT w.*, if(s.adj_close IS NULL, 'inserted', 'replaced')
FROM winners w LEFT JOIN silver_prices s USING (ticker, trade_date)
