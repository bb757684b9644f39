WITH quoted AS (
    SELECT
        '''' || regexp_replace(COLUMNS('^name'), '[\\'']', '\\\0', 'g')
            .replace(chr(10), '\n').replace(chr(13), '\r') || '''',
        fixed_amount
    FROM accepted_transfers
    WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL AND isfinite(amount)
)
SELECT
    printf('MERGE (accountFrom:Account {accountNum:%s})', nameOrig)
    || printf('-[r:TRANSFER_TO {amount:%s}]->', fixed_amount)
    || printf('(accountTo:Account {accountNum:%s})', nameDest) AS statement
FROM quoted
