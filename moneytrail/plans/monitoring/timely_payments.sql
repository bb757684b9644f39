SELECT *
FROM accepted_transfers
WHERE nameOrig IS NOT NULL AND isfinite(amount) AND amount > 0 AND received_us - publish_us <= 3600000000
