SELECT
    window_start_ms,
    window_start_ms + 500 AS window_end_ms,
    count(*) AS transfers,
    count(*) FILTER (isFraud = 1) AS fraud_transfers,
    sum(if(isfinite(amount) AND amount > 0, amount, 0)) AS amount_total
FROM (SELECT *, floor(publish_ms / 500)::BIGINT * 500 AS window_start_ms FROM accepted_transfers)
GROUP BY window_start_ms
