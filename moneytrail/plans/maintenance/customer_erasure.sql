WITH departed AS (
    SELECT customer_id FROM customer_snapshot_load WHERE reason IS NULL
    EXCEPT SELECT split_part(line, ',', 1) FROM customer_lines_next
), closed AS (
    SELECT account FROM current_accounts JOIN departed USING (customer_id)
), items AS (
    SELECT 'customers' AS store, customer_id AS item
    FROM customer_snapshot_load WHERE reason IS NULL AND customer_id NOT IN (FROM departed)
    UNION ALL
    SELECT 'accounts', account FROM current_accounts WHERE account NOT IN (FROM closed)
    UNION ALL
    SELECT 'graph', unnest([src_account, dst_account])
    FROM stored_paths
    WHERE src_customer_id NOT IN (FROM departed) AND dst_customer_id NOT IN (FROM departed)
        AND src_account NOT IN (FROM closed) AND dst_account NOT IN (FROM closed)
    UNION ALL
    SELECT 'warehouse', if(named IN (FROM closed), NULL, named)
    FROM (SELECT unnest([nameOrig, nameDest]) AS named FROM transfer_history)
)
SELECT store, item, count(*) AS row_count FROM items GROUP BY ALL
