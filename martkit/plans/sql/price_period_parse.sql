-- Period texts as month keys and whether the period is usable.
WITH k AS (SELECT product_code, valid_from, valid_to, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
           FROM price_history)
SELECT *, coalesce(from_key IS NOT NULL AND to_key IS NOT NULL AND from_key % 100 BETWEEN 1 AND 12
                   AND to_key % 100 BETWEEN 1 AND 12 AND from_key <= to_key, false) AS period_ok
FROM k
