-- Monthly quantity, revenue and average selling price beside that of the previous six months
-- with sales; ratios rounded half away from zero with integer arithmetic on cents.
WITH p AS (
  SELECT product_code,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key
  FROM price_history),
m AS (
  SELECT f.year, f.month, f.revenue_m, f.quantity
  FROM sales_facts f
  LEFT JOIN p ON f.product_code = p.product_code
             AND f.year * 100 + f.month BETWEEN p.from_key AND p.to_key),
mon AS (
  SELECT year, month, CAST(sum(quantity) AS HUGEINT) AS q,
         CAST(round(sum(revenue_m * 1000000), 2) * 100 AS HUGEINT) AS v100
  FROM m GROUP BY year, month),
w AS (
  SELECT *, sum(v100) OVER x AS sv, sum(q) OVER x AS sq
  FROM mon WINDOW x AS (ORDER BY year NULLS FIRST, month NULLS FIRST ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)),
r AS (
  SELECT *, CASE WHEN q <> 0 THEN sign(v100) * sign(q) * ((abs(v100) * 2 + abs(q)) // (2 * abs(q))) END AS p100
  FROM w)
SELECT year, month, CAST(q AS DECIMAL(38,0)) AS quantity,
       CAST(sign(v100) * ((abs(v100) * 2 + 100) // 200) AS DECIMAL(38,0)) AS revenue,
       CAST(sign(p100) * ((abs(p100) * 2 + 100) // 200) AS DECIMAL(38,0)) AS avg_price,
       CASE WHEN sq <> 0 THEN CAST(sign(sv) * sign(sq) * ((abs(sv) * 2 + 100 * abs(sq)) // (200 * abs(sq)))
                                   AS DECIMAL(38,0)) END AS trailing_avg_price
FROM r
