WITH stored AS (
    SELECT 'warehouse' AS sink, nameOrig AS item, amount FROM accepted_transfers
    UNION ALL SELECT 'graph', src_account, amount FROM transfer_paths
    UNION ALL SELECT 'rejects', reason, 0 FROM reject_quarantine
)
SELECT sink, item, count(*) AS row_count, sum(if(isfinite(amount), abs(amount), 0)) AS amount_total
FROM stored
GROUP BY ALL
