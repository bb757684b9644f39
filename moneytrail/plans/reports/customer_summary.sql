WITH involved AS (
    SELECT
        unnest(list_distinct([src.customer_id, dst.customer_id])) AS customer_id,
        src.customer_id AS payer, dst.customer_id AS payee, nameOrig, nameDest, amount, isFraud
    FROM payments
    LEFT JOIN current_accounts AS src ON src.account = nameOrig
    LEFT JOIN current_accounts AS dst ON dst.account = nameDest
)
SELECT
    c.customer_id,
    c.customer_name,
    (SELECT count(*) FROM current_accounts AS a WHERE a.customer_id = c.customer_id) AS accounts,
    count(*) FILTER (payer = c.customer_id) AS sent_count,
    sum(if(payer = c.customer_id, amount, 0)) AS sent_amount,
    count(*) FILTER (payee = c.customer_id) AS received_count,
    sum(if(payee = c.customer_id, amount, 0)) AS received_amount,
    count(DISTINCT if(payer = c.customer_id, nameDest, nameOrig))
        FILTER (payer IS DISTINCT FROM payee) AS counterparties,
    count(*) FILTER (isFraud = 1) AS fraud_transfers
FROM known_customers AS c LEFT JOIN involved USING (customer_id)
WHERE NOT is_next
GROUP BY c.customer_id, c.customer_name
