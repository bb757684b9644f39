SELECT * EXCLUDE (step_no, cents, positive_amount), count(*) AS copies
FROM measured_history
GROUP BY ALL
