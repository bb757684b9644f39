WITH sides AS (
    SELECT
        id, 'origin' AS side, nameOrig AS account, amount,
        oldbalanceOrg AS old_balance, newbalanceOrig AS new_balance, oldbalanceOrg - amount AS expected
    FROM transfer_history
    UNION ALL
    SELECT id, 'destination', nameDest, amount, oldbalanceDest, newbalanceDest, oldbalanceDest + amount
    FROM transfer_history
)
SELECT * EXCLUDE (expected)
FROM sides
WHERE NOT (old_balance = 0 AND new_balance = 0)
    AND isfinite(amount) AND isfinite(old_balance) AND isfinite(new_balance)
    AND abs(new_balance - expected) > 0.005
