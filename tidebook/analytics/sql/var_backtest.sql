-- uses: historical_var
SELECT
    portfolio_name, as_of_date, count(*)::INT AS tested_days,
    (count(*) FILTER (is_breach))::INT AS breaches, breach_rate,
    2 * sum(ln(if(is_breach, breach_rate / 0.05, (1 - breach_rate) / 0.95))) AS likelihood_ratio,
    likelihood_ratio > 3.841459 AS is_rejected
FROM (
    SELECT *, avg(is_breach::INT) OVER (PARTITION BY portfolio_name, as_of_date) AS breach_rate
    FROM historical_var
)
GROUP BY portfolio_name, as_of_date, breach_rate
