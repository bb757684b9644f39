SELECT
    nameOrig AS account,
    (floor(publish_ms / 120000)::BIGINT - back) * 120000 AS window_start_ms,
    count(*) AS transfers,
    sum(amount) AS amount_total,
    max(amount) AS amount_max
FROM (SELECT *, unnest(range(5)) AS back FROM timely_payments)
GROUP BY ALL
HAVING count(*) >= 5
