-- Unrounded revenue, cost and net per region and month, with the unpriced fact rows.
WITH p AS (
  SELECT product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
  FROM price_history),
m AS (
  SELECT f.region_code, f.year, f.month, f.revenue_m, f.quantity * p.unit_price AS cost,
         p.product_code IS NULL AS unpriced
  FROM sales_facts f
  LEFT JOIN p ON f.product_code = p.product_code
             AND f.year * 100 + f.month BETWEEN p.from_key AND p.to_key)
SELECT region_code, year, month, CAST(sum(revenue_m) AS DECIMAL(38,6)) AS revenue_m,
       CAST(sum(cost) AS DECIMAL(38,2)) AS cost,
       CAST(sum(revenue_m) * 1000000 - sum(cost) AS DECIMAL(38,2)) AS net_revenue,
       count(*) FILTER (WHERE unpriced) AS unpriced_rows
FROM m GROUP BY region_code, year, month
