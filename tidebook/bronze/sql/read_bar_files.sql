-- uses: dated_bar_files
SELECT
    file_path, folder_date, bar IS NULL AS is_corrupt,
    CASE WHEN json_type(bar, '$.ticker') = 'VARCHAR' THEN bar ->> 'ticker' END AS ticker,
    try_cast(regexp_extract(bar ->> 'date', '^ *(\d{4}-\d{2}-\d{2})([T ]|$)', 1) AS DATE)
        AS trade_date,
    try_cast(bar ->> 'open' AS DOUBLE) AS open,
    try_cast(bar ->> 'high' AS DOUBLE) AS high,
    try_cast(bar ->> 'low' AS DOUBLE) AS low,
    try_cast(bar ->> 'close' AS DOUBLE) AS close,
    try_cast(bar ->> 'adjClose' AS DOUBLE) AS adj_close,
    trunc(try_cast(bar ->> 'volume' AS DOUBLE))::BIGINT AS volume,
    trunc(try_cast(bar ->> 'adjVolume' AS DOUBLE))::BIGINT AS adj_volume
FROM dated_bar_files
