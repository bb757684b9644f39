WITH RECURSIVE kept(delivery_id, message_id, received_us) AS (
    SELECT delivery_id, message_id, received_us FROM numbered_deliveries WHERE is_first
    UNION ALL
    SELECT first(d.delivery_id ORDER BY d.received_us, d.delivery_id), message_id, min(d.received_us)
    FROM kept JOIN numbered_deliveries AS d USING (message_id)
    WHERE d.received_us >= kept.received_us + 600000000
    GROUP BY message_id
)
SELECT delivery_id, message_id, floor(received_us / 1000)::BIGINT AS received_ms FROM kept
