WITH resolved AS (
    SELECT * FROM known_accounts WHERE is_next AND customer_name IS NOT NULL
)
SELECT
    coalesce(src.customer_id, p.src_customer_id) AS src_customer_id,
    coalesce(src.customer_name, p.src_customer_name) AS src_customer_name,
    p.src_account,
    coalesce(src.card, p.src_card) AS src_card,
    coalesce(src.expiration, p.src_expiration) AS src_expiration,
    p.amount,
    p.dst_account,
    coalesce(dst.card, p.dst_card) AS dst_card,
    coalesce(dst.expiration, p.dst_expiration) AS dst_expiration,
    coalesce(dst.customer_id, p.dst_customer_id) AS dst_customer_id,
    coalesce(dst.customer_name, p.dst_customer_name) AS dst_customer_name,
    count(*) AS source_rows,
    count(*) FILTER (
        src.customer_id <> p.src_customer_id OR src.customer_name <> p.src_customer_name
        OR src.card <> p.src_card OR src.expiration <> p.src_expiration
        OR dst.customer_id <> p.dst_customer_id OR dst.customer_name <> p.dst_customer_name
        OR dst.card <> p.dst_card OR dst.expiration <> p.dst_expiration
    ) AS changed_rows
FROM stored_paths AS p
LEFT JOIN resolved AS src ON src.account = p.src_account
LEFT JOIN resolved AS dst ON dst.account = p.dst_account
GROUP BY ALL
