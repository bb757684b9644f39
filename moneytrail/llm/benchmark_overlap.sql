WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS passage
    FROM texts, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(start)
    WHERE is_item AND len(words) > 0
), following AS (
    SELECT id AS doc_id, start,
           list(word) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts WHERE NOT is_item)
), stretches AS (
    SELECT doc_id, start, width, array_to_string(ahead[1:width], ' ') AS passage
    FROM following, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM stretches JOIN item_windows USING (width, passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
