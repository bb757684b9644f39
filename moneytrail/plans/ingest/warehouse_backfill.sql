SELECT * FROM streamed_rows
EXCEPT ALL
SELECT * FROM transfer_history
