SELECT *, count(*) AS copies, false AS is_new FROM stored_paths GROUP BY ALL
UNION ALL
SELECT *, 1, true FROM (SELECT * EXCLUDE (transfers) FROM transfer_paths EXCEPT SELECT * FROM stored_paths)
