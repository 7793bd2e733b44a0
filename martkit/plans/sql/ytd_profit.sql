-- Company year-to-date revenue, cost and net after each month, restarting each year
-- (a NULL month sorts first, as in the source database).
WITH p AS (
  SELECT product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
  FROM price_history),
m AS (
  SELECT f.year, f.month, f.revenue_m, f.quantity * p.unit_price AS cost
  FROM sales_facts f
  LEFT JOIN p ON f.product_code = p.product_code
             AND f.year * 100 + f.month BETWEEN p.from_key AND p.to_key),
mon AS (
  SELECT year, month,
         round(sum(revenue_m) * 1000000, 0) AS r,
         round(sum(cost), 0) AS c,
         round(sum(revenue_m) * 1000000 - sum(cost), 0) AS n
  FROM m GROUP BY year, month)
SELECT year, month,
       CAST(sum(r) OVER w AS DECIMAL(38,0)) AS ytd_revenue,
       CAST(sum(c) OVER w AS DECIMAL(38,0)) AS ytd_cost,
       CAST(sum(n) OVER w AS DECIMAL(38,0)) AS ytd_net_revenue
FROM mon
WINDOW w AS (PARTITION BY year ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
