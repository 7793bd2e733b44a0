-- Successive price versions per product with the previous price and the change in percent,
-- rounded half away from zero with integer arithmetic on cents.
WITH k AS (SELECT product_code, product_name, unit_price, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
           FROM price_history),
s AS (
  SELECT product_code, from_key, to_key, unit_price,
         row_number() OVER w AS seq, lag(unit_price) OVER w AS previous_price
  FROM k WHERE product_code IS NOT NULL AND from_key IS NOT NULL
  WINDOW w AS (PARTITION BY product_code ORDER BY from_key, to_key ASC NULLS LAST, unit_price ASC NULLS LAST,
                                               product_name ASC NULLS LAST)),
c AS (SELECT *, CAST(unit_price * 100 AS HUGEINT) AS p, CAST(previous_price * 100 AS HUGEINT) AS q FROM s)
SELECT product_code, CAST(seq AS INTEGER) AS seq, from_key, to_key, unit_price, previous_price,
       CASE WHEN q IS NOT NULL AND q <> 0 AND p IS NOT NULL THEN
         CAST(CAST(sign(p - q) * sign(q) * ((abs(p - q) * 20000 + abs(q)) // (2 * abs(q))) AS DECIMAL(38,0)) / 100
              AS DECIMAL(20,2)) END AS change_pct
FROM c
