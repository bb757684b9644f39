SELECT
    file = 'next_customers' AS is_next,
    cells[1] AS customer_id, cells[2] AS customer_name, cells[4] AS birthday, cells[6] AS country
FROM checked_lines
WHERE file LIKE '%customers' AND reason IS NULL
