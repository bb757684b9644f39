WITH RECURSIVE sides AS (
    SELECT
        unnest([nameOrig, nameDest]) AS account, unnest([nameDest, nameOrig]) AS other,
        unnest([true, false]) AS is_sender, positive_amount
    FROM measured_history
    WHERE isFraud = 1 AND nameOrig <> nameDest
), reached(account, origin) AS (
    SELECT account, account FROM sides
    UNION
    SELECT other, origin FROM reached JOIN sides USING (account) WHERE origin < other
)
SELECT
    ring,
    count(DISTINCT account) AS accounts,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT (account, is_sender)) - count(DISTINCT account) AS intermediaries,
    count(*) FILTER (is_sender) AS transfers,
    sum(if(is_sender, positive_amount, 0)) AS amount_total
FROM sides
JOIN (SELECT account, min(origin) AS ring FROM reached GROUP BY account) USING (account)
LEFT JOIN current_accounts USING (account)
GROUP BY ring
