WITH RECURSIVE trails(account, step_no, direct) AS (
    SELECT nameDest, step_no, true FROM payments WHERE isFraud = 1 AND step_no IS NOT NULL
    UNION
    SELECT nameDest, p.step_no, false
    FROM trails JOIN payments AS p ON nameOrig = account AND p.step_no >= trails.step_no
)
SELECT account, min(step_no) AS first_step, bool_or(direct) AS direct FROM trails GROUP BY account
