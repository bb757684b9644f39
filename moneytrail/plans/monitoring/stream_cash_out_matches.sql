SELECT
    t.delivery_id AS transfer_delivery_id, c.delivery_id AS cash_out_delivery_id,
    t.nameDest AS account, t.nameOrig AS payer, c.nameDest AS agent, t.amount,
    (c.publish_us - t.publish_us) // 1000 AS gap_ms
FROM timely_payments AS t JOIN timely_payments AS c ON c.nameOrig = t.nameDest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.nameDest IS NOT NULL
    AND c.publish_us - t.publish_us BETWEEN 0 AND 3600000000
