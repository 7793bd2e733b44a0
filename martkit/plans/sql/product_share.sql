-- Each product's share of its known region's 2020 gross revenue, rounded half away from zero
-- with integer arithmetic on micro-units.
WITH f AS (
  SELECT f.region_code, f.product_code, f.revenue_m
  FROM sales_facts f WHERE f.year = 2020 AND f.region_code IN (SELECT region_code FROM sales_regions)),
g AS (
  SELECT region_code, product_code,
         CAST(sum(revenue_m) * 1000000 AS HUGEINT) AS num,
         (SELECT CAST(sum(x.revenue_m) * 1000000 AS HUGEINT) FROM f x WHERE x.region_code = f.region_code) AS den
  FROM f GROUP BY region_code, product_code)
SELECT g.region_code, r.region_name, g.product_code, 2020 AS year,
       CASE WHEN g.product_code IS NOT NULL AND g.den <> 0 AND g.num IS NOT NULL THEN
         CAST(CAST(sign(g.num) * sign(g.den) * ((abs(g.num) * 20000 + abs(g.den)) // (2 * abs(g.den)))
                   AS DECIMAL(38,0)) / 10000 AS DECIMAL(10,4)) END AS revenue_share
FROM g JOIN sales_regions r ON g.region_code = r.region_code
