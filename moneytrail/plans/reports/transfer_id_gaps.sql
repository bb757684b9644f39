WITH ids AS (
    SELECT id FROM transfer_history WHERE id > 0
    UNION
    SELECT id FROM accepted_transfers WHERE id > 0
)
SELECT previous + 1 AS first_missing, id - 1 AS last_missing, id - previous - 1 AS missing_ids
FROM (SELECT id, lag(id) OVER (ORDER BY id) AS previous FROM ids)
WHERE id - previous > 1
