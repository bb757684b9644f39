WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS payees FROM account_links QUALIFY payees >= 5
)
SELECT
    a.src AS account_a, b.src AS account_b,
    count(*) AS shared_payees, count(*) / (a.payees + b.payees - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.payees, b.payees
HAVING similarity >= 0.5
