-- uses: dim_security, dim_date, dim_portfolio
SELECT
    'dim_portfolio' AS dimension, portfolio_id AS member_id, portfolio_name AS member_name,
    as_of_date AS member_date
FROM dim_portfolio
UNION ALL SELECT 'dim_security', security_id, ticker, NULL FROM dim_security
UNION ALL SELECT 'dim_date', date_id, NULL, trade_date FROM dim_date
