SELECT
    type,
    count(*) FILTER (isFraud = 1 AND isFlaggedFraud = 1) AS caught,
    count(*) FILTER (isFraud = 1 AND isFlaggedFraud <> 1) AS missed,
    count(*) FILTER (isFraud <> 1 AND isFlaggedFraud = 1) AS false_alarms,
    count(*) - caught - missed - false_alarms AS clean,
    caught / nullif(caught + false_alarms, 0) AS flag_precision,
    caught / nullif(caught + missed, 0) AS flag_recall,
    sum(if(isFraud = 1 AND isFlaggedFraud <> 1, positive_amount, 0)) AS missed_amount
FROM measured_history
GROUP BY type
