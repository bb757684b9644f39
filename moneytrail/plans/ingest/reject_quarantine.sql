SELECT *
FROM (
    SELECT file AS stage, reason, NULL AS message_id, line AS raw FROM checked_lines WHERE file NOT LIKE 'next%'
    UNION ALL
    SELECT 'decode', reason, message_id, raw
    FROM numbered_deliveries JOIN decode_transfers USING (delivery_id)
    WHERE is_first
    UNION ALL
    SELECT 'enrich', reason, message_id, raw FROM enriched_by_export WHERE NOT is_next
)
WHERE reason IS NOT NULL
