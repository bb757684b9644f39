WITH countries AS (
    SELECT account, upper(country) AS country FROM current_accounts WHERE regexp_full_match(country, '[A-Za-z]{2}')
), corridors AS (
    SELECT
        coalesce(src.country, 'unknown') AS src_country,
        coalesce(dst.country, 'unknown') AS dst_country,
        count(*) AS transfers,
        sum(amount) AS amount_total,
        count(*) FILTER (isFraud = 1) AS fraud_transfers
    FROM payments
    LEFT JOIN countries AS src ON src.account = nameOrig
    LEFT JOIN countries AS dst ON dst.account = nameDest
    GROUP BY ALL
)
SELECT *, amount_total / sum(amount_total) OVER (PARTITION BY src_country) AS outflow_share FROM corridors
