SELECT
    src.customer_id AS src_customer_id, src.customer_name AS src_customer_name,
    src.account AS src_account, src.card AS src_card, src.expiration AS src_expiration,
    coalesce(try_cast(h.amount::VARCHAR AS DECIMAL(38, 6))::VARCHAR::DOUBLE, h.amount) AS amount,
    dst.account AS dst_account, dst.card AS dst_card, dst.expiration AS dst_expiration,
    dst.customer_id AS dst_customer_id, dst.customer_name AS dst_customer_name,
    count(*) AS transfers
FROM transfer_history AS h
JOIN current_accounts AS src ON src.account = nameOrig
JOIN current_accounts AS dst ON dst.account = nameDest
WHERE isfinite(h.amount) AND src.customer_name IS NOT NULL AND dst.customer_name IS NOT NULL
GROUP BY ALL
