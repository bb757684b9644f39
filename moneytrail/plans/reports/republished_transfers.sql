SELECT
    first(delivery_id ORDER BY received_us, delivery_id) AS first_delivery_id,
    id::BIGINT AS id, nameOrig, nameDest, amount, count(*) AS copies,
    max(publish_ms) - min(publish_ms) AS span_ms
FROM accepted_transfers
GROUP BY
    id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
    nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
HAVING copies > 1
