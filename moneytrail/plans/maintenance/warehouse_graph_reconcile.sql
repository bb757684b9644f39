SELECT
    * EXCLUDE (transfers, copies),
    CASE WHEN copies IS NULL THEN 'missing' WHEN transfers IS NULL THEN 'unexpected' ELSE 'repeated' END AS status,
    coalesce(transfers, 0) AS transfers,
    coalesce(copies, 0) AS copies
FROM graph_rebuild AS expected
NATURAL FULL JOIN (SELECT *, count(*) AS copies FROM stored_paths GROUP BY ALL) AS stored
WHERE expected.transfers IS NULL OR stored.copies IS DISTINCT FROM 1
