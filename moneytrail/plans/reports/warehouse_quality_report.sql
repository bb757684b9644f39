WITH counts AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (id = 0) AS missing_id,
        count(*) FILTER (id <> 0 AND id_rows > 1) AS repeated_id,
        count(*) FILTER (step_no IS NULL) AS bad_step,
        count(*) FILTER (coalesce(type, '') = '') AS missing_type,
        count(*) FILTER ('' IN (coalesce(nameOrig, ''), coalesce(nameDest, ''))) AS missing_account,
        count(*) FILTER (trim(nameOrig, ' ') <> nameOrig OR trim(nameDest, ' ') <> nameDest) AS padded_account,
        count(*) FILTER (nameOrig = nameDest) AS self_transfer,
        count(*) FILTER (NOT isfinite(amount)) AS non_finite_amount,
        count(*) FILTER (isfinite(amount) AND amount <= 0) AS non_positive_amount,
        count(*) FILTER (least(oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest) < 0) AS negative_balance,
        count(*) FILTER (isFraud NOT IN (0, 1) OR isFlaggedFraud NOT IN (0, 1)) AS bad_flag
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS id_rows FROM measured_history)
)
SELECT rule, checked_rows, failed_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule VALUE failed_rows)
