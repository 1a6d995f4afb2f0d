-- uses: valid_bars, valid_lines
WITH arrivals AS (
    SELECT
        'dim_portfolio' AS dimension, portfolio_name AS member_name, as_of_date AS member_date,
        uploaded_at AS arrived_at
    FROM valid_lines
    UNION ALL SELECT 'dim_security', ticker, NULL, landed_at FROM valid_bars
    UNION ALL SELECT 'dim_date', NULL, trade_date, landed_at FROM valid_bars
), members AS (
    SELECT
        dimension, member_name, member_date,
        min(arrived_at) >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AS is_new
    FROM arrivals
    GROUP BY dimension, member_name, member_date
)
SELECT
    dimension,
    (row_number() OVER (PARTITION BY dimension ORDER BY is_new, member_name, member_date))::INT
        AS member_id,
    member_name, member_date, is_new
FROM members
