SELECT 1 AS pull_no, * FROM transfer_history
UNION ALL
SELECT
    if(received_us < epoch_us(TIMESTAMP '2024-02-01'), 2, 3), id, step::VARCHAR, type, amount,
    nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM accepted_transfers
