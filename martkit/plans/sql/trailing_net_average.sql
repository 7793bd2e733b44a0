-- Mean net revenue of each region's three previous monthly rows.
WITH p AS (
  SELECT product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
  FROM price_history),
m AS (
  SELECT f.region_code, f.year, f.month, f.revenue_m, f.quantity * p.unit_price AS cost
  FROM sales_facts f
  LEFT JOIN p ON f.product_code = p.product_code
             AND f.year * 100 + f.month BETWEEN p.from_key AND p.to_key),
net AS (
  SELECT region_code, year, month, CAST(round(sum(revenue_m) * 1000000 - sum(cost), 0) AS HUGEINT) AS n
  FROM m GROUP BY region_code, year, month),
w AS (
  SELECT region_code, year, month,
         sum(n) OVER x AS s, count(n) OVER x AS c
  FROM net WINDOW x AS (PARTITION BY region_code ORDER BY year NULLS FIRST, month NULLS FIRST ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT region_code, year, month,
       CASE WHEN c > 0 THEN CAST(sign(s) * ((abs(s) * 2 + c) // (2 * c)) AS DECIMAL(38,0)) END AS trailing_avg_net
FROM w
