WITH RECURSIVE links AS (
    SELECT
        unnest(['C' || src_customer_id, 'C' || dst_customer_id, 'A' || src_account]) AS a,
        unnest(['A' || src_account, 'A' || dst_account, 'A' || dst_account]) AS b
    FROM graph_merge
), steps AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(vertex, origin) AS (
    SELECT a, a FROM steps GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN steps ON a = vertex WHERE origin < b
), named AS (
    SELECT if(vertex[1] = 'A', 'Account', 'Customer') AS label, vertex[2:] AS entity_key, min(origin)[2:] AS component
    FROM reached
    GROUP BY vertex
)
SELECT named.*, earlier.component AS old_component
FROM named LEFT JOIN entity_components AS earlier USING (label, entity_key)
