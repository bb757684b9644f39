SELECT
    delivery_id,
    strftime(make_timestamp(publish_us), '%Y-%m-%dT%H') AS publish_hour,
    message_id,
    cardinality(attributes)::INT AS attribute_count,
    octet_length(payload)::INT AS payload_bytes,
    publish_ms,
    received_ms
FROM transfer_messages JOIN numbered_deliveries USING (delivery_id)
