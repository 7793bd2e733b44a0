-- Per product and month: average selling price beside that of its previous six months with
-- sales; ratios rounded half away from zero with integer arithmetic on cents.
WITH mon AS (
  SELECT product_code, year, month, CAST(sum(quantity) AS HUGEINT) AS q,
         CAST(round(sum(revenue_m * 1000000), 2) * 100 AS HUGEINT) AS v100
  FROM sales_facts GROUP BY product_code, year, month),
w AS (
  SELECT *, sum(v100) OVER x AS sv, sum(q) OVER x AS sq
  FROM mon WINDOW x AS (PARTITION BY product_code ORDER BY year NULLS FIRST, month NULLS FIRST
                        ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)),
r AS (
  SELECT *, CASE WHEN q <> 0 THEN sign(v100) * sign(q) * ((abs(v100) * 2 + abs(q)) // (2 * abs(q))) END AS p100
  FROM w)
SELECT product_code, year, month, CAST(q AS DECIMAL(38,0)) AS quantity,
       CAST(sign(p100) * ((abs(p100) * 2 + 100) // 200) AS DECIMAL(38,0)) AS avg_price,
       CASE WHEN sq <> 0 THEN CAST(sign(sv) * sign(sq) * ((abs(sv) * 2 + 100 * abs(sq)) // (200 * abs(sq)))
                                   AS DECIMAL(38,0)) END AS trailing_avg_price
FROM r
