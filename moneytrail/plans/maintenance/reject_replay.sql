SELECT
    delivery_id, earlier.id::BIGINT AS id, earlier.reason AS old_reason,
    later.reason AS new_reason, later.src_customer_id, later.dst_customer_id
FROM enriched_by_export AS earlier JOIN enriched_by_export AS later USING (delivery_id)
WHERE NOT earlier.is_next AND later.is_next AND earlier.reason LIKE 'unknown%'
