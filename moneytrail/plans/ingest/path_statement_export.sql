WITH quoted AS (
    SELECT
        '''' || regexp_replace(COLUMNS('^(src|dst)_'), '[\\'']', '\\\0', 'g')
            .replace(chr(10), '\n').replace(chr(13), '\r') || '''',
        fixed_amount
    FROM enriched_by_export
    WHERE NOT is_next AND reason IS NULL
)
SELECT
    printf('MERGE (custA:Customer {custId:%s,name:%s})-[:OWNS]->', src_customer_id, src_customer_name)
    || printf('(acctA:Account {accountNumber:%s, cardNumber:%s , expiration:%s})',
        src_account, src_card, src_expiration)
    || printf('-[r:TRANSFER_TO {amount:%s}]->', fixed_amount)
    || printf('(acctB:Account {accountNumber:%s, cardNumber:%s , expiration:%s})',
        dst_account, dst_card, dst_expiration)
    || printf('<-[:OWNS]-(custB:Customer {custId:%s,name:%s})', dst_customer_id, dst_customer_name) AS statement
FROM quoted
