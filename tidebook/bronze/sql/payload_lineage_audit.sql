-- uses: payload_folders
SELECT
    partition_date, ticker,
    CASE
        WHEN p.body IS NULL THEN 'no_payload'
        WHEN m.body IS NULL THEN 'no_meta'
        WHEN m.meta IS NULL THEN 'broken_meta'
        WHEN (m.meta ->> 'ticker') IS DISTINCT FROM ticker
            OR (m.meta ->> 'partition_date') IS DISTINCT FROM partition_date
            OR (m.meta ->> 'requested_startDate') IS DISTINCT FROM partition_date
            OR (m.meta ->> 'requested_endDate') IS DISTINCT FROM partition_date THEN 'meta_mismatch'
        WHEN p.bars IS NULL THEN 'bad_payload'
        WHEN len(p.bars) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    len(p.bars)::INT AS bar_count, strlen(p.body) AS payload_bytes,
    m.meta ->> 'ingested_at_utc' AS ingested_at_utc
FROM (SELECT * FROM payload_folders WHERE kind = 'payload') p
FULL JOIN (SELECT * FROM payload_folders WHERE kind = 'request_meta') m
    USING (partition_date, ticker)
