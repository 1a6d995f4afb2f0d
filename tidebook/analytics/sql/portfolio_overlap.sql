-- uses: latest_holdings
SELECT
    a.portfolio_name AS portfolio_a, b.portfolio_name AS portfolio_b,
    a.holding_count::INT AS size_a, b.holding_count::INT AS size_b, count(*)::INT AS shared_tickers,
    count(*) / (a.holding_count + b.holding_count - count(*)) AS jaccard
FROM latest_holdings a JOIN latest_holdings b USING (ticker)
WHERE a.portfolio_name < b.portfolio_name
GROUP BY a.portfolio_name, b.portfolio_name, a.holding_count, b.holding_count
HAVING shared_tickers >= 3 AND jaccard >= 0.5
