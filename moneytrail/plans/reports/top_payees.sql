SELECT
    nameOrig AS account,
    (row_number() OVER (PARTITION BY nameOrig ORDER BY sum(cents) DESC, nameDest))::INT AS payee_rank,
    nameDest AS payee,
    count(*) AS transfers,
    sum(cents)::BIGINT AS total_cents,
    sum(cents) / sum(sum(cents)) OVER (PARTITION BY nameOrig) AS outflow_share
FROM measured_history
WHERE nameOrig <> nameDest AND cents IS NOT NULL
GROUP BY nameOrig, nameDest
QUALIFY payee_rank <= 3
