-- Month ranges between the months that a product's price versions match, where none matches.
WITH k AS (SELECT product_code, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key FROM price_history),
months AS (SELECT y * 100 + m AS month FROM range(1900, 2101) a(y), range(1, 13) b(m)),
ok AS (SELECT k.product_code, min(month) AS from_key, max(month) AS to_key
       FROM (SELECT DISTINCT * FROM k) k JOIN months ON month BETWEEN k.from_key AND k.to_key
       WHERE product_code IS NOT NULL GROUP BY k.product_code, k.from_key, k.to_key),
s AS (SELECT product_code, from_key,
             max(to_key) OVER (PARTITION BY product_code ORDER BY from_key, to_key
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM ok),
n AS (SELECT *, CASE WHEN covered % 100 >= 12 THEN (covered // 100 + 1) * 100 + 1 ELSE covered + 1 END AS after,
             CASE WHEN from_key % 100 <= 1 THEN (from_key // 100 - 1) * 100 + 12 ELSE from_key - 1 END AS before
      FROM s WHERE covered IS NOT NULL)
SELECT product_code, CAST(after AS INTEGER) AS gap_from, CAST(before AS INTEGER) AS gap_to FROM n WHERE from_key > after
