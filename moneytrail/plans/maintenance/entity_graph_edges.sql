SELECT
    'OWNS' AS relationship, customer_id AS from_key, account AS to_key,
    NULL::DOUBLE AS amount, count(*) AS merged_edges
FROM path_ends
GROUP BY ALL
UNION ALL
SELECT 'TRANSFER_TO', src_account, dst_account, amount, count(*)
FROM (SELECT DISTINCT * FROM stored_paths)
GROUP BY ALL
