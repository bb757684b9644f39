SELECT delivery_id, id::BIGINT AS id, COLUMNS('^src_'), amount, COLUMNS('^dst_'), reason
FROM enriched_by_export
WHERE NOT is_next
