WITH lines AS (
    SELECT
        file_path,
        unnest([l FOR l IN regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') IF l != ''][2:])
            AS line
    FROM holding_files
), split AS (
    SELECT
        file_path,
        [
            nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)
        ] AS fields
    FROM lines
)
SELECT
    file_path, fields[1] AS portfolio_name,
    coalesce(nullif(regexp_extract(file_path, '/as_of_date=([^/]*)/', 1), ''), fields[2])
        AS as_of_date,
    fields[3] AS ticker, fields[4] AS quantity, len(fields) != 4 AS is_malformed
FROM split
