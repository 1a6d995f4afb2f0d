-- uses: benchmark_comparison, portfolio_drawdowns, dim_date, dim_portfolio
SELECT
    portfolio_id, date_id, trade_date, portfolio_value, b.daily_return, cumulative_return,
    if(count(b.daily_return) OVER w21 = 21, stddev_samp(b.daily_return) OVER w21 * sqrt(252), NULL)
        AS vol_21d_ann,
    if(count(b.daily_return) OVER w63 = 63, stddev_samp(b.daily_return) OVER w63 * sqrt(252), NULL)
        AS vol_63d_ann,
    drawdown,
    min(drawdown) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS max_drawdown_to_date,
    CASE
        WHEN count(excess_return) OVER w63 = 63 AND var_samp(benchmark_return) OVER w63 > 0
        THEN covar_samp(b.daily_return, benchmark_return) OVER w63
            / var_samp(benchmark_return) OVER w63
    END AS beta_63d
FROM benchmark_comparison b
JOIN portfolio_drawdowns USING (portfolio_name, as_of_date, trade_date)
JOIN dim_portfolio USING (portfolio_name, as_of_date)
JOIN dim_date USING (trade_date)
WINDOW
    w21 AS (PARTITION BY portfolio_id ORDER BY trade_date ROWS 20 PRECEDING),
    w63 AS (PARTITION BY portfolio_id ORDER BY trade_date ROWS 62 PRECEDING)
