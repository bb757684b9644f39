SELECT delivery_id, message_id, publish_ms, received_ms
FROM numbered_deliveries
WHERE is_first
