SELECT nameOrig AS account, nameDest AS payee, delivery_id, amount, publish_ms
FROM accepted_transfers ANTI JOIN transfer_history USING (nameOrig, nameDest)
WHERE nameOrig <> nameDest
QUALIFY row_number() OVER (PARTITION BY nameOrig, nameDest ORDER BY received_us, delivery_id) = 1
