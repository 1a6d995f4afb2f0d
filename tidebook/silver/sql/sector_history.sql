-- uses: clean_profiles
WITH versions AS (
    SELECT *
    FROM clean_profiles
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY ticker, valid_from)
), starts AS (
    SELECT *
    FROM versions
    WINDOW w AS (PARTITION BY ticker ORDER BY valid_from)
    QUALIFY sector IS DISTINCT FROM lag(sector) OVER w OR industry != lag(industry) OVER w
)
SELECT
    ticker, valid_from, lead(valid_from) OVER w - 1 AS valid_to, sector, industry,
    (row_number() OVER w)::INT AS version, lead(valid_from) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY ticker ORDER BY valid_from)
