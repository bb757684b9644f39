-- The lines of all four lookup files, with their cells and the reason for refusing them.
WITH lines AS (
    SELECT 'customers' AS file, 2 AS needed, line FROM customer_lines
    UNION ALL SELECT 'accounts', 4, line FROM account_lines
    UNION ALL SELECT 'next_customers', 2, line FROM customer_lines_next
    UNION ALL SELECT 'next_accounts', 4, line FROM account_lines_next
), split AS (
    SELECT file, line, CASE WHEN len(parts) >= needed THEN parts END AS cells
    FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM lines)
)
SELECT
    *,
    CASE
        WHEN cells IS NULL THEN 'short_line'
        WHEN count(*) OVER (PARTITION BY file, cells[1]) > 1 THEN 'duplicate_key'
    END AS reason
FROM split
