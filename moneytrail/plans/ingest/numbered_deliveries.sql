-- Every delivery with its payload as text, and whether it is the first of its message id.
SELECT
    delivery_id,
    attributes['id'] AS message_id,
    epoch_us(publish_time) AS publish_us,
    epoch_us(received_time) AS received_us,
    floor(epoch_us(publish_time) / 1000)::BIGINT AS publish_ms,
    floor(epoch_us(received_time) / 1000)::BIGINT AS received_ms,
    coalesce(
        try(decode(payload)),
        array_to_string(
            list_transform(
                regexp_extract_all(
                    hex(payload), '(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..'
                ),
                lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))
            ),
            ''
        )
    ) AS raw,
    attributes['id'] IS NULL
        OR row_number() OVER (PARTITION BY attributes['id'] ORDER BY received_time, delivery_id) = 1 AS is_first
FROM transfer_messages
