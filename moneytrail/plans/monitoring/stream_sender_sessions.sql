WITH gaps AS (
    SELECT *, publish_us - lag(publish_us) OVER (PARTITION BY nameOrig ORDER BY publish_us) AS gap_us
    FROM timely_payments
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 1800000000) OVER (PARTITION BY nameOrig ORDER BY publish_us) AS session_no
    FROM gaps
)
SELECT
    nameOrig AS account, min(publish_ms) AS start_ms, max(publish_ms) AS end_ms,
    count(*) AS transfers, sum(amount) AS amount_total, count(DISTINCT nameDest) AS payees
FROM numbered
GROUP BY nameOrig, session_no
