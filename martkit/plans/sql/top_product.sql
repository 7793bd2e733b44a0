-- Highest-revenue product of each known region, all years pooled.
WITH g AS (
  SELECT f.region_code, f.product_code, sum(f.revenue_m) AS rev
  FROM sales_facts f WHERE f.region_code IN (SELECT region_code FROM sales_regions)
  GROUP BY f.region_code, f.product_code),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_code
                               ORDER BY rev DESC NULLS LAST, product_code ASC NULLS LAST) AS rn
  FROM g)
SELECT k.region_code, r.region_name, k.product_code AS top_product_code,
       CAST(round(k.rev, 2) AS DECIMAL(38,2)) AS product_revenue_m
FROM ranked k JOIN sales_regions r ON k.region_code = r.region_code
WHERE k.rn = 1
