-- Product-months matched by several price versions and the fact rows that adds.
WITH k AS (SELECT product_code, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key FROM price_history),
m AS (SELECT product_code, year, month, count(*) AS fact_rows FROM sales_facts
      WHERE product_code IS NOT NULL GROUP BY ALL),
x AS (SELECT m.product_code, m.year, m.month, m.fact_rows, count(*) AS matched_price_rows
      FROM m JOIN k ON k.product_code = m.product_code AND m.year * 100 + m.month BETWEEN k.from_key AND k.to_key
      GROUP BY ALL)
SELECT product_code, year, month, matched_price_rows, fact_rows, fact_rows * (matched_price_rows - 1) AS extra_rows
FROM x WHERE matched_price_rows >= 2
