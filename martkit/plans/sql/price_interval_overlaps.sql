-- Products with overlapping price versions, counted pair by pair.
WITH k AS MATERIALIZED (
  SELECT row_number() OVER () AS id, product_code, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
  FROM price_history),
u AS (SELECT * FROM k WHERE product_code IS NOT NULL AND from_key IS NOT NULL AND to_key IS NOT NULL),
o AS (SELECT a.product_code, count(*) AS pairs FROM u a JOIN u b
      ON a.product_code = b.product_code AND a.id < b.id AND a.from_key <= b.to_key AND b.from_key <= a.to_key
      GROUP BY a.product_code)
SELECT u.product_code, count(*) AS priced_rows, any_value(o.pairs) AS overlapping_pairs
FROM u JOIN o ON o.product_code = u.product_code GROUP BY u.product_code
