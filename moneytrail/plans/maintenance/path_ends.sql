-- Both ends of every distinct stored path.
SELECT
    unnest([src_customer_id, dst_customer_id]) AS customer_id,
    unnest([src_customer_name, dst_customer_name]) AS customer_name,
    unnest([src_account, dst_account]) AS account,
    unnest([src_card, dst_card]) AS card,
    unnest([src_expiration, dst_expiration]) AS expiration
FROM (SELECT DISTINCT * FROM stored_paths)
