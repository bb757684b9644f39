-- The strict JSON object at the start of each payload that has one.
WITH prefixes AS (
    SELECT delivery_id, array_to_string(pieces[:n], '}') || '}' AS object
    FROM (SELECT delivery_id, string_split(raw, '}') AS pieces FROM numbered_deliveries),
        unnest(range(1, len(pieces))) AS closing(n)
)
SELECT delivery_id, object
FROM prefixes
WHERE json_valid(object)
    AND NOT regexp_matches(regexp_replace(object, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
