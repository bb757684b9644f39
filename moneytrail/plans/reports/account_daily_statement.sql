WITH days AS (
    SELECT
        account,
        day_no,
        count(*) FILTER (is_sender) AS sent_count,
        sum(if(is_sender, amount, 0)) AS sent_amount,
        count(*) FILTER (NOT is_sender) AS received_count,
        sum(if(is_sender, 0, amount)) AS received_amount
    FROM (SELECT *, unnest([nameOrig, nameDest]) AS account, unnest([true, false]) AS is_sender FROM payments)
    WHERE day_no IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(sent_amount) OVER so_far AS sent_to_date, sum(received_amount) OVER so_far AS received_to_date
FROM days
WINDOW so_far AS (PARTITION BY account ORDER BY day_no)
