WITH counted AS (
    SELECT
        'Customer' AS label, customer_id AS entity_key, customer_name AS name,
        NULL::VARCHAR AS card_number, NULL::VARCHAR AS expiration, count(*) AS ends
    FROM path_ends
    GROUP BY ALL
    UNION ALL
    SELECT 'Account', account, NULL, card, expiration, count(*) FROM path_ends GROUP BY ALL
)
SELECT * EXCLUDE (ends), count(*) OVER entity AS versions, (sum(ends) OVER entity)::BIGINT AS path_ends
FROM counted
WINDOW entity AS (PARTITION BY label, entity_key)
QUALIFY row_number() OVER (PARTITION BY label, entity_key ORDER BY ends DESC, name, card_number, expiration) = 1
