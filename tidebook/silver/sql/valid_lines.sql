-- uses: typed_lines
SELECT *
FROM typed_lines
WHERE portfolio_name IS NOT NULL AND as_of_date IS NOT NULL AND ticker IS NOT NULL AND quantity > 0
