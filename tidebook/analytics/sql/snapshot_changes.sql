-- uses: snapshot_steps
SELECT
    *,
    CASE
        WHEN previous_quantity = 0 THEN 'opened'
        WHEN quantity = 0 THEN 'closed'
        WHEN quantity > previous_quantity THEN 'increased'
        ELSE 'reduced'
    END AS change
FROM snapshot_steps
WHERE quantity != previous_quantity
