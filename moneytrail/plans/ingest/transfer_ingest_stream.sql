SELECT
    id::BIGINT AS id, step::VARCHAR AS step, type, t.amount,
    nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
    isFraud::BIGINT AS isFraud, isFlaggedFraud::BIGINT AS isFlaggedFraud, src_customer_id, dst_customer_id
FROM accepted_transfers AS t
LEFT JOIN transfer_paths AS p ON src_account = nameOrig AND dst_account = nameDest AND p.amount = graph_amount
