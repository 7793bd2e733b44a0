-- Region-year revenue, cost and net revenue, facts priced by every covering price version.
WITH p AS (
  SELECT product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
  FROM price_history),
m AS (
  SELECT f.region_code, f.year, f.revenue_m, f.quantity * p.unit_price AS cost
  FROM sales_facts f
  LEFT JOIN p ON f.product_code = p.product_code
             AND f.year * 100 + f.month BETWEEN p.from_key AND p.to_key),
g AS (
  SELECT region_code, year, sum(revenue_m) AS rev, sum(cost) AS cost FROM m GROUP BY region_code, year)
SELECT g.region_code, r.region_name, g.year,
       CAST(round(g.rev, 2) AS DECIMAL(38,2)) AS revenue_m,
       CAST(g.cost AS DECIMAL(38,2)) AS cost,
       CAST(round(g.rev * 1000000 - g.cost, 2) AS DECIMAL(38,2)) AS net_revenue
FROM g LEFT JOIN sales_regions r ON g.region_code = r.region_code
