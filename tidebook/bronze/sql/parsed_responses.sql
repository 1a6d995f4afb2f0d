WITH elements AS (
    SELECT DISTINCT
        *, CASE WHEN try(json_type(body)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM feed_responses
)
SELECT
    * EXCLUDE (items),
    CASE
        WHEN http_status = 200 AND len([x FOR x IN items IF json_type(x) = 'OBJECT']) = len(items)
        THEN items
    END AS bars
FROM elements
