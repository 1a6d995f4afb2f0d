SELECT
    *,
    regexp_extract(file_path, '^bars/trade_date=([^/]+)/', 1) AS folder_date,
    CASE WHEN try(json_type(body)) = 'OBJECT' THEN body::JSON END AS bar
FROM bar_files
WHERE regexp_full_match(file_path, 'bars/trade_date=[^/]+/[^/]+')
