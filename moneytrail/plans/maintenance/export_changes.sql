WITH cells AS (
    SELECT is_next, 'customer' AS entity, customer_id AS entity_key, 'customer_name' AS field, customer_name AS value
    FROM known_customers
    UNION ALL
    SELECT
        is_next, 'account', account,
        unnest(['customer_id', 'card_number', 'expiration']), unnest([customer_id, card, expiration])
    FROM known_accounts
), paired AS (
    SELECT
        entity, entity_key, field,
        max(value) FILTER (NOT is_next) AS old_value, max(value) FILTER (is_next) AS new_value
    FROM cells
    GROUP BY ALL
)
SELECT
    entity, entity_key, field,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_value, new_value
FROM paired
WHERE old_value IS DISTINCT FROM new_value
