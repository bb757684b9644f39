WITH RECURSIVE links AS (
    SELECT
        unnest(['C' || src_customer_id, 'C' || dst_customer_id, 'A' || src_account]) AS a,
        unnest(['A' || src_account, 'A' || dst_account, 'A' || dst_account]) AS b
    FROM stored_paths
), steps AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(vertex, origin) AS (
    SELECT a, a FROM steps GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN steps ON a = vertex WHERE origin < b
), named AS (
    SELECT vertex, min(origin) AS origin FROM reached GROUP BY vertex
)
SELECT
    if(vertex[1] = 'A', 'Account', 'Customer') AS label,
    vertex[2:] AS entity_key,
    origin[2:] AS component,
    count(*) FILTER (vertex[1] = 'C') OVER (PARTITION BY origin) AS customers,
    count(*) FILTER (vertex[1] = 'A') OVER (PARTITION BY origin) AS accounts
FROM named
