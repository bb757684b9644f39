-- First deliveries that decode, with the amount also as the graph keeps it and as statements print it.
SELECT
    * EXCLUDE (reason, is_first),
    coalesce(try_cast(amount::VARCHAR AS DECIMAL(38, 6))::VARCHAR::DOUBLE, amount) AS graph_amount,
    if(signbit(amount), '-', '') || try_cast(abs(amount)::VARCHAR AS DECIMAL(38, 6))::VARCHAR AS fixed_amount
FROM numbered_deliveries JOIN decode_transfers USING (delivery_id)
WHERE is_first AND reason IS NULL
