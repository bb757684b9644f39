SELECT
    account,
    if(customer_id IS NULL, 'unknown_account', 'unknown_customer') AS problem,
    customer_id,
    count(*) FILTER (is_sender) AS sent_count,
    count(*) FILTER (NOT is_sender) AS received_count,
    sum(positive_amount) AS amount_total
FROM (
    SELECT unnest([nameOrig, nameDest]) AS account, unnest([true, false]) AS is_sender, positive_amount
    FROM measured_history
)
LEFT JOIN current_accounts USING (account)
WHERE account IS NOT NULL AND customer_name IS NULL
GROUP BY ALL
