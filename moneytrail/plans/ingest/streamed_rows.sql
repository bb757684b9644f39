SELECT
    id::BIGINT AS id, step::VARCHAR AS step, type, amount,
    nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
    isFraud::BIGINT AS isFraud, isFlaggedFraud::BIGINT AS isFlaggedFraud
FROM accepted_transfers
