-- Each accepted transfer twice: looked up in the current export, and in the next.
SELECT
    t.*,
    src.customer_id AS src_customer_id, src.customer_name AS src_customer_name,
    nameOrig AS src_account, src.card AS src_card, src.expiration AS src_expiration,
    nameDest AS dst_account, dst.card AS dst_card, dst.expiration AS dst_expiration,
    dst.customer_id AS dst_customer_id, dst.customer_name AS dst_customer_name,
    CASE
        WHEN src.account IS NULL THEN 'unknown_src_account'
        WHEN dst.account IS NULL THEN 'unknown_dst_account'
        WHEN src.customer_name IS NULL THEN 'unknown_src_customer'
        WHEN dst.customer_name IS NULL THEN 'unknown_dst_customer'
        WHEN NOT isfinite(amount) THEN 'non_finite_amount'
    END AS reason
FROM (SELECT *, unnest([false, true]) AS is_next FROM accepted_transfers) AS t
LEFT JOIN known_accounts AS src ON src.account = nameOrig AND src.is_next = t.is_next
LEFT JOIN known_accounts AS dst ON dst.account = nameDest AND dst.is_next = t.is_next
