-- uses: dated_bar_files
SELECT
    folder_date, count(*) AS source_files, sum(strlen(body))::BIGINT AS body_bytes,
    min(file_path) AS first_path, max(file_path) AS last_path, max(written_at) AS last_written_at
FROM dated_bar_files
GROUP BY folder_date
