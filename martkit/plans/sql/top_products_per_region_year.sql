-- The five best-selling products by revenue per region and year.
WITH g AS (SELECT region_code, year, product_code, sum(revenue_m) AS rev FROM sales_facts GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region_code, year
                                   ORDER BY rev DESC NULLS LAST, product_code ASC NULLS LAST) AS rank FROM g)
SELECT region_code, year, CAST(rank AS INTEGER) AS rank, product_code, CAST(rev AS DECIMAL(38,6)) AS revenue_m
FROM r WHERE rank <= 5
