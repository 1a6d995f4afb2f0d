-- uses: portfolio_overlap
WITH RECURSIVE edges (source, target) AS (
    SELECT portfolio_a, portfolio_b FROM portfolio_overlap
    UNION ALL SELECT portfolio_b, portfolio_a FROM portfolio_overlap
), reached (portfolio_name, origin) AS (
    SELECT portfolio_name, portfolio_name
    FROM latest_holdings
    WHERE portfolio_name NOT IN (SELECT portfolio_b FROM portfolio_overlap)
    UNION SELECT target, origin FROM reached JOIN edges ON source = portfolio_name
)
SELECT
    portfolio_name, family, count(*) OVER (PARTITION BY family) AS family_size,
    (SELECT count(*) FROM edges WHERE source = portfolio_name) AS links
FROM (SELECT portfolio_name, min(origin) AS family FROM reached GROUP BY portfolio_name)
