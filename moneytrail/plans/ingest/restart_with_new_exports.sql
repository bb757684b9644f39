SELECT DISTINCT COLUMNS('^src_'), graph_amount AS amount, COLUMNS('^dst_')
FROM enriched_by_export
WHERE reason IS NULL AND is_next = (received_us >= epoch_us(TIMESTAMP '2024-02-01'))
