SELECT
    CASE grouping(day_no, type) WHEN 0 THEN 'day_type' WHEN 1 THEN 'day' WHEN 2 THEN 'type' ELSE 'all' END AS grain,
    day_no,
    type,
    count(*) AS transfers,
    sum(amount) AS amount_total,
    max(amount) AS amount_max,
    count(DISTINCT nameOrig) AS payers,
    count(*) FILTER (isFraud = 1) AS fraud_transfers,
    sum(if(isFraud = 1, amount, 0)) AS fraud_amount
FROM payments
WHERE step_no IS NOT NULL
GROUP BY CUBE (day_no, type)
HAVING count(*) > 0
