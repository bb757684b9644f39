-- Warehouse rows with the hour and day of a readable step, and the amount in the forms that reports use.
SELECT
    *,
    CASE WHEN regexp_full_match(step, '[0-9]+') THEN nullif(try_cast(step AS INT), 0) END AS step_no,
    ((step_no - 1) // 24 + 1)::INT AS day_no,
    CASE
        WHEN amount BETWEEN 0.01 AND 1e12 THEN (try_cast(amount::VARCHAR AS DECIMAL(18, 2)) * 100)::BIGINT
    END AS cents,
    if(isfinite(amount) AND amount > 0, amount, 0) AS positive_amount
FROM transfer_history
