SELECT
    id, nameOrig AS account, step_no, cents,
    count(*) OVER week_before AS baseline_count,
    (sum(cents) OVER week_before)::BIGINT AS baseline_cents
FROM measured_history
WHERE nameOrig IS NOT NULL AND cents IS NOT NULL AND step_no IS NOT NULL
WINDOW week_before AS (PARTITION BY nameOrig ORDER BY step_no RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 5 AND cents::HUGEINT * baseline_count > 5 * baseline_cents::HUGEINT
