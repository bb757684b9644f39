SELECT * FROM transfer_history
UNION ALL
SELECT * FROM streamed_rows
