WITH files AS (
    SELECT
        *,
        regexp_extract(file_path, '^eod/date=([^/]*)', 1) AS partition_date,
        regexp_extract(file_path, '/ticker=([^/]*)', 1) AS ticker,
        regexp_extract(file_path, '(\w+)\.json$', 1) AS kind,
        CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS meta,
        CASE WHEN try(json_type(body)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM payload_files
    WHERE regexp_full_match(file_path, 'eod/date=[^/]*/ticker=[^/]*/(payload|request_meta)\.json')
)
SELECT
    * EXCLUDE (items),
    CASE WHEN len([x FOR x IN items IF json_type(x) = 'OBJECT']) = len(items) THEN items END AS bars
FROM files
