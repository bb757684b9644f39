WITH usable AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM measured_history
    WHERE nameOrig <> nameDest AND cents IS NOT NULL AND step_no IS NOT NULL
)
SELECT
    o.nameOrig AS account, i.nameOrig AS payer, o.nameDest AS payee, i.id AS in_id, o.id AS out_id,
    i.cents AS in_cents, o.cents AS out_cents, o.step_no - i.step_no AS steps_held
FROM usable AS o JOIN usable AS i ON i.nameDest = o.nameOrig AND (i.step_no, i.id) < (o.step_no, o.id)
QUALIFY row_number() OVER (PARTITION BY o.row_no ORDER BY i.step_no DESC, i.id DESC, i.cents DESC, i.nameOrig) = 1
    AND steps_held <= 24 AND 10 * o.cents BETWEEN 9 * i.cents AND 10 * i.cents
