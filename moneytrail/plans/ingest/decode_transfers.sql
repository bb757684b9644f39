WITH members AS (
    SELECT
        delivery_id,
        member.key AS name,
        member.value ->> '$' AS text,
        CASE
            WHEN member.key IN ('id', 'step', 'isFraud', 'isFlaggedFraud') THEN 'integer'
            WHEN member.key IN ('amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest')
                THEN 'double'
            WHEN member.key IN ('type', 'nameOrig', 'nameDest') THEN 'text'
        END AS kind
    FROM payload_objects, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY delivery_id, member.key ORDER BY member.id DESC) = 1
), numbers AS (
    SELECT
        *,
        CASE
            WHEN coalesce(text, '') = '' THEN 0
            WHEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity') THEN try_cast(text AS DOUBLE)
        END AS number
    FROM members
), checked AS (
    SELECT
        delivery_id,
        CASE
            WHEN bool_or(kind IS NULL) THEN 'unknown_field'
            WHEN bool_or(kind = 'double' AND number IS NULL
                OR kind = 'integer' AND try_cast(trunc(number) AS INT) IS NULL)
                THEN 'bad_value'
        END AS problem,
        map(list(name), list(number)) AS number,
        map(list(name), list(text)) AS text
    FROM numbers
    GROUP BY delivery_id
), fields AS (
    SELECT
        delivery_id,
        trunc(coalesce(number['id'], 0))::INT AS id,
        trunc(coalesce(number['step'], 0))::INT AS step,
        text['type'] AS type,
        coalesce(number['amount'], 0) AS amount,
        text['nameOrig'] AS nameOrig,
        coalesce(number['oldbalanceOrg'], 0) AS oldbalanceOrg,
        coalesce(number['newbalanceOrig'], 0) AS newbalanceOrig,
        text['nameDest'] AS nameDest,
        coalesce(number['oldbalanceDest'], 0) AS oldbalanceDest,
        coalesce(number['newbalanceDest'], 0) AS newbalanceDest,
        trunc(coalesce(number['isFraud'], 0))::INT AS isFraud,
        trunc(coalesce(number['isFlaggedFraud'], 0))::INT AS isFlaggedFraud
    FROM payload_objects LEFT JOIN checked USING (delivery_id)
    WHERE problem IS NULL
)
SELECT delivery_id, if(object IS NULL, 'malformed_json', problem) AS reason, fields.* EXCLUDE (delivery_id)
FROM transfer_messages
LEFT JOIN payload_objects USING (delivery_id)
LEFT JOIN checked USING (delivery_id)
LEFT JOIN fields USING (delivery_id)
