-- The accounts of both exports, with their owner's details where the same export has them.
SELECT *
FROM (
    SELECT
        file = 'next_accounts' AS is_next,
        cells[1] AS account, cells[2] AS customer_id, cells[3] AS card, cells[4] AS expiration
    FROM checked_lines
    WHERE file LIKE '%accounts' AND reason IS NULL
)
LEFT JOIN known_customers USING (is_next, customer_id)
