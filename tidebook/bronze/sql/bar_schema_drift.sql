-- uses: dated_bar_files
WITH fields AS (
    SELECT folder_date, field.key AS field_name, field.type AS kind
    FROM dated_bar_files, json_each(bar) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY file_path, field.key)
)
SELECT
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS files,
    count(*) / (SELECT count(bar) FROM dated_bar_files) AS file_share,
    min(folder_date) AS first_folder_date,
    max(folder_date) AS last_folder_date,
    field_name IN (
        'ticker', 'date', 'open', 'high', 'low', 'close', 'adjClose', 'volume', 'adjVolume'
    ) AS is_used
FROM fields
GROUP BY 1, 2
