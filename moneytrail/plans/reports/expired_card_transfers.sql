SELECT
    delivery_id, id::BIGINT AS id, account, customer_id, expiration, amount,
    date_diff('month', try_strptime(replace(expiration, '/', '/20'), '%m/%Y'), make_timestamp(publish_us))::INT
        AS months_overdue
FROM accepted_transfers JOIN current_accounts ON account = nameOrig
WHERE regexp_full_match(expiration, '[0-9]{2}/[0-9]{2}') AND months_overdue > 0
