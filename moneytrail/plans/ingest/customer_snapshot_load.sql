SELECT line, cells[1] AS customer_id, cells[2] AS customer_name, reason
FROM checked_lines
WHERE file = 'customers'
