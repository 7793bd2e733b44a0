-- Facts per region, product and month with the one unit price whose period starts last.
WITH versions AS (
  SELECT product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(CAST(valid_from AS DECIMAL(18,2)) * 100 AS INT) END AS f,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(CAST(valid_to AS DECIMAL(18,2)) * 100 AS INT) END AS t
  FROM price_history WHERE unit_price IS NOT NULL),
monthly AS (
  SELECT region_code, product_code, year, month, sum(revenue_m) AS revenue_m, sum(quantity) AS quantity
  FROM sales_facts GROUP BY ALL),
priced AS (
  SELECT m.*, (SELECT v.unit_price FROM versions v
               WHERE v.product_code = m.product_code AND m.year * 100 + m.month BETWEEN v.f AND v.t
               ORDER BY v.f DESC, v.unit_price DESC LIMIT 1) AS unit_price
  FROM monthly m)
SELECT region_code, region_name, product_code, year, month, revenue_m, quantity, unit_price,
       quantity * unit_price AS cost, revenue_m * 1000000 - quantity * unit_price AS net_revenue
FROM priced LEFT JOIN sales_regions USING (region_code)
