WITH neighbours AS (
    SELECT account, other, bool_or(pays) AS pays, bool_or(NOT pays) AS is_paid
    FROM (
        SELECT unnest([src, dst]) AS account, unnest([dst, src]) AS other, unnest([true, false]) AS pays
        FROM account_links
    )
    GROUP BY ALL
), corners AS (
    SELECT x.account, count(*) AS closed
    FROM neighbours AS x
    JOIN neighbours AS y ON y.account = x.account AND x.other < y.other
    JOIN neighbours AS z ON z.account = x.other AND z.other = y.other
    GROUP BY ALL
)
SELECT
    account,
    count(*) FILTER (pays) AS payees,
    count(*) FILTER (is_paid) AS payers,
    count(*) FILTER (pays AND is_paid) AS mutual,
    coalesce(closed, 0) AS triangles,
    coalesce(closed / (count(*) * (count(*) - 1) / 2), 0) AS clustering
FROM neighbours LEFT JOIN corners USING (account)
GROUP BY account, closed
