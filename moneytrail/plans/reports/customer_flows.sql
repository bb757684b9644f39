SELECT
    src.customer_id AS src_customer_id,
    dst.customer_id AS dst_customer_id,
    src.customer_name AS src_customer_name,
    dst.customer_name AS dst_customer_name,
    count(*) AS transfers,
    sum(amount) AS amount_total,
    count(DISTINCT (nameOrig, nameDest)) AS account_pairs,
    count(*) FILTER (isFraud = 1) AS fraud_transfers
FROM payments
JOIN current_accounts AS src ON src.account = nameOrig
JOIN current_accounts AS dst ON dst.account = nameDest
WHERE src.customer_name IS NOT NULL AND dst.customer_name IS NOT NULL
GROUP BY ALL
