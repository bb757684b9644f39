SELECT
    nameOrig AS account, nameDest AS payee, cents, count(*) AS transfers, count(DISTINCT day_no) AS days,
    min(day_no) AS first_day, max(day_no) AS last_day, (last_day - first_day) / (days - 1) AS mean_gap_days
FROM measured_history
WHERE nameOrig <> nameDest AND cents IS NOT NULL AND day_no IS NOT NULL
GROUP BY nameOrig, nameDest, cents
HAVING days >= 3
