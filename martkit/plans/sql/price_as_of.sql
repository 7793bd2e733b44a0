-- Price versions covering 2024.12 per product.
WITH k AS (SELECT product_code, product_name, unit_price, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
           FROM price_history),
c AS (SELECT * FROM k WHERE product_code IS NOT NULL AND from_key <= 202412 AND 202412 <= to_key),
named AS (SELECT product_code, product_name, row_number() OVER (PARTITION BY product_code
            ORDER BY from_key DESC, unit_price DESC NULLS LAST, product_name DESC NULLS LAST) AS rn FROM c)
SELECT c.product_code, n.product_name, count(*) AS matched_rows, min(c.unit_price) AS min_price,
       max(c.unit_price) AS max_price
FROM c JOIN named n ON n.product_code = c.product_code AND n.rn = 1
GROUP BY c.product_code, n.product_name
