SELECT *, CASE WHEN regexp_full_match(step, '[0-9]+') THEN ((nullif(try_cast(step AS INT), 0) - 1) // 24 + 1)::INT END
    AS day_no
FROM warehouse_append
