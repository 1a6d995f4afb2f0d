-- uses: valid_lines
WITH versions AS (
    SELECT
        portfolio_name, as_of_date, ticker,
        max(quantity) FILTER (uploaded_at < TIMESTAMPTZ '2024-04-01 00:00:00+00') AS stored,
        max(quantity) FILTER (uploaded_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS uploaded
    FROM valid_lines
    GROUP BY portfolio_name, as_of_date, ticker
), earlier_ids AS (
    SELECT
        portfolio_name, (row_number() OVER (ORDER BY portfolio_name))::INT AS previous_portfolio_id
    FROM versions
    WHERE stored IS NOT NULL
    GROUP BY portfolio_name
)
SELECT
    (dense_rank() OVER (ORDER BY portfolio_name))::INT AS portfolio_id,
    portfolio_name, as_of_date, ticker, coalesce(uploaded, stored) AS quantity,
    CASE WHEN uploaded IS NULL THEN 'kept' WHEN stored IS NULL THEN 'inserted' ELSE 'replaced' END
        AS origin,
    previous_portfolio_id
FROM versions LEFT JOIN earlier_ids USING (portfolio_name)
