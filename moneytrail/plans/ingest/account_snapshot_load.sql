SELECT
    line, cells[1] AS account_number, cells[2] AS customer_id,
    cells[3] AS card_number, cells[4] AS expiration, reason
FROM checked_lines
WHERE file = 'accounts'
