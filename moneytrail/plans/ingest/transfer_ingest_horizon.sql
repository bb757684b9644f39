WITH transfers AS (
    SELECT * FROM stream_dedup_horizon JOIN decode_transfers USING (delivery_id) WHERE reason IS NULL
), owners AS (
    SELECT delivery_id, src.customer_id AS src_customer_id, dst.customer_id AS dst_customer_id
    FROM transfers
    JOIN current_accounts AS src ON src.account = nameOrig
    JOIN current_accounts AS dst ON dst.account = nameDest
    WHERE src.customer_name IS NOT NULL AND dst.customer_name IS NOT NULL AND isfinite(amount)
)
SELECT
    id::BIGINT AS id, step::VARCHAR AS step, type, amount,
    nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
    isFraud::BIGINT AS isFraud, isFlaggedFraud::BIGINT AS isFlaggedFraud, src_customer_id, dst_customer_id
FROM transfers LEFT JOIN owners USING (delivery_id)
