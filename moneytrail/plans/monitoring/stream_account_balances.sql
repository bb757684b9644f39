SELECT
    account,
    last(if(account = nameDest, newbalanceDest, newbalanceOrig) ORDER BY publish_us, delivery_id) AS balance,
    max(publish_ms) AS as_of_ms,
    count(*) FILTER (is_sender) AS sent_count,
    sum(if(is_sender, amount, 0)) AS sent_amount,
    count(*) FILTER (NOT is_sender) AS received_count,
    sum(if(is_sender, 0, amount)) AS received_amount
FROM (SELECT *, unnest([nameOrig, nameDest]) AS account, unnest([true, false]) AS is_sender FROM accepted_transfers)
WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND isfinite(amount) AND amount > 0
GROUP BY account
