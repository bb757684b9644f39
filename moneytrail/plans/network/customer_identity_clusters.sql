WITH RECURSIVE people AS (
    SELECT
        customer_id, birthday,
        translate(trim(customer_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM known_customers
    WHERE NOT is_next
), links AS (
    SELECT a.customer_id, b.customer_id AS other
    FROM people AS a JOIN people AS b USING (name, birthday)
    WHERE name <> '' AND regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM current_accounts AS a JOIN current_accounts AS b USING (card)
    WHERE card <> '' AND a.customer_name IS NOT NULL AND b.customer_name IS NOT NULL
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id)
)
SELECT customer_id, min(origin) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
