WITH spelled AS (
    SELECT
        *,
        trim(replace(split_part(abs(amount)::VARCHAR, 'e', 1), '.', ''), '0') AS digits,
        try_cast(split_part(printf('%.15e', amount), 'e', 2) AS INT) AS exponent
    FROM accepted_transfers
)
SELECT
    delivery_id,
    message_id,
    id::BIGINT AS id,
    printf(
        'Transaction happened from %s to %s, with amount :%s',
        coalesce(nameOrig, 'null'),
        coalesce(nameDest, 'null'),
        CASE
            WHEN isnan(amount) THEN 'NaN'
            WHEN isinf(amount) THEN if(amount < 0, '-Infinity', 'Infinity')
            WHEN amount = 0 OR abs(amount) >= 0.001 AND abs(amount) < 1e7 THEN amount::VARCHAR
            ELSE if(amount < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' || exponent
        END
    ) AS sentence
FROM spelled
