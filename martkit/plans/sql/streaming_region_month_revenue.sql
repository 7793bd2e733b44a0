-- Revenue, quantity and fact-row totals per region and month over all facts.
SELECT region_code, year, month, CAST(sum(revenue_m) AS DECIMAL(38,6)) AS revenue_m,
       CAST(sum(quantity) AS DECIMAL(38,0)) AS quantity, count(*) AS fact_rows
FROM sales_facts GROUP BY region_code, year, month
