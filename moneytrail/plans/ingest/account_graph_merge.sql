SELECT DISTINCT nameOrig AS src_account, nameDest AS dst_account, graph_amount AS amount
FROM accepted_transfers
WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND isfinite(graph_amount)
