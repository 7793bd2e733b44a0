-- Region-product-months carried by several fact rows.
WITH d AS (
  SELECT region_code, product_code, year, month, revenue_m, quantity, count(*) AS n
  FROM sales_facts GROUP BY ALL)
SELECT region_code, product_code, year, month, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS exact_repeats, CAST(sum(revenue_m * n) AS DECIMAL(38,6)) AS revenue_m
FROM d GROUP BY region_code, product_code, year, month HAVING sum(n) > 1
