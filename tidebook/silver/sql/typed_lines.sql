SELECT
    line AS raw,
    trim(portfolio_name, ' ') AS portfolio_name,
    try_cast(regexp_extract(as_of_date, '^ *(\d{4}-\d{2}-\d{2})([T ]|$)', 1) AS DATE) AS as_of_date,
    upper(trim(ticker, ' ')) AS ticker,
    CASE
        WHEN regexp_full_match(
            quantity, '(?i) *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)|nan) *'
        )
        THEN try_cast(quantity AS DOUBLE)
    END AS quantity,
    uploaded_at
FROM raw_holdings AS line
