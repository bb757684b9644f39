WITH legs AS (
    SELECT nameOrig AS src, nameDest AS dst, sum(amount) AS total, bool_or(isFraud = 1)::INT AS fraud
    FROM payments
    WHERE nameOrig <> nameDest
    GROUP BY ALL
)
SELECT
    a.src AS account_a, b.src AS account_b, c.src AS account_c,
    least(a.total, b.total, c.total) AS round_amount,
    a.fraud + b.fraud + c.fraud AS fraud_legs
FROM legs AS a JOIN legs AS b ON b.src = a.dst JOIN legs AS c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
