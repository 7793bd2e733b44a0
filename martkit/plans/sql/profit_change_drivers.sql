-- Yearly change in net revenue per region by volume, price, cost and assortment.
WITH versions AS (
  SELECT product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(CAST(valid_from AS DECIMAL(18,2)) * 100 AS INT) END AS f,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(CAST(valid_to AS DECIMAL(18,2)) * 100 AS INT) END AS t
  FROM price_history WHERE unit_price IS NOT NULL),
monthly AS (
  SELECT region_code, product_code, year, month, sum(revenue_m) * 1000000 AS revenue, sum(quantity) AS quantity
  FROM sales_facts WHERE year IS NOT NULL GROUP BY ALL),
mart AS (
  SELECT m.*, quantity * (SELECT v.unit_price FROM versions v
                          WHERE v.product_code = m.product_code AND m.year * 100 + m.month BETWEEN v.f AND v.t
                          ORDER BY v.f DESC, v.unit_price DESC LIMIT 1) AS cost
  FROM monthly m),
yearly AS (
  SELECT coalesce(region_code, -1) AS region, product_code AS product, year, sum(quantity) AS q, sum(revenue) AS r, sum(cost) AS c
  FROM mart WHERE revenue IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.region, b.region) AS region, coalesce(a.year, b.year + 1) AS year,
         coalesce(a.q, 0) AS q1, coalesce(a.r, 0) AS r1, coalesce(a.c, 0) AS c1,
         coalesce(b.q, 0) AS q0, coalesce(b.r, 0) AS r0, coalesce(b.c, 0) AS c0
  FROM yearly a FULL JOIN yearly b ON a.region = b.region AND a.product = b.product AND a.year = b.year + 1)
SELECT nullif(region, -1) AS region_code, year, sum((r1 - c1) - (r0 - c0)) AS net_change,
       coalesce(sum((q1 - q0)::DOUBLE * (r0 - c0)::DOUBLE / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS volume_effect,
       coalesce(sum(r1::DOUBLE - q1::DOUBLE * r0::DOUBLE / q0) FILTER (q0 > 0 AND q1 > 0), 0) AS price_effect,
       coalesce(sum(q1::DOUBLE * c0::DOUBLE / q0 - c1::DOUBLE) FILTER (q0 > 0 AND q1 > 0), 0) AS cost_effect,
       coalesce(sum(((r1 - c1) - (r0 - c0))::DOUBLE) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS assortment_effect
FROM pairs
WHERE (region, year) IN (SELECT (region, year) FROM yearly) AND (region, year - 1) IN (SELECT (region, year) FROM yearly)
GROUP BY ALL
