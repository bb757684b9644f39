WITH usable AS (SELECT * FROM payments WHERE nameOrig <> nameDest AND step_no IS NOT NULL)
SELECT id, nameOrig AS account, nameDest AS payee, step_no, amount, isFraud = 1 AS is_reported
FROM usable AS drain
WHERE isfinite(oldbalanceOrg) AND oldbalanceOrg > 0 AND newbalanceOrig = 0 AND NOT EXISTS (
    SELECT 1 FROM usable AS earlier
    WHERE earlier.nameOrig = drain.nameOrig AND earlier.nameDest = drain.nameDest AND earlier.step_no < drain.step_no
)
