WITH dated AS (
    SELECT DISTINCT
        *,
        try_cast(regexp_extract(bar_date, '^ *(\d{4}-\d{2}-\d{2})([T ]|$)', 1) AS DATE)
            AS trade_date
    FROM price_corrections
)
SELECT *, count(*) OVER (PARTITION BY ticker, trade_date) AS corrections
FROM dated
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY received_at DESC, correction_id DESC
) = 1
