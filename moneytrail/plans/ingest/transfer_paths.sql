SELECT COLUMNS('^src_'), graph_amount AS amount, COLUMNS('^dst_'), count(*) AS transfers
FROM enriched_by_export
WHERE NOT is_next AND reason IS NULL
GROUP BY ALL
