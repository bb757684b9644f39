WITH compared AS (
    SELECT
        attributes['id'] AS message_id,
        coalesce(hex(payload), 'none') AS body,
        first_value(delivery_id) OVER receipt AS kept_delivery_id,
        payload IS DISTINCT FROM first_value(payload) OVER receipt AS is_lost
    FROM transfer_messages
    WHERE attributes['id'] IS NOT NULL
    WINDOW receipt AS (PARTITION BY attributes['id'] ORDER BY received_time, delivery_id)
)
SELECT
    message_id, kept_delivery_id, count(*) AS deliveries, count(DISTINCT body) AS payloads,
    count(*) FILTER (is_lost) AS lost_deliveries
FROM compared
GROUP BY ALL
HAVING payloads > 1
