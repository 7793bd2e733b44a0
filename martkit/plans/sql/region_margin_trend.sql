-- Monthly net margin per region beside the revenue-weighted margin of its previous three
-- monthly rows, rounded half away from zero with integer arithmetic on cents.
WITH p AS (SELECT product_code, unit_price, CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INTEGER) END AS from_key, CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INTEGER) END AS to_key FROM price_history),
m AS (
  SELECT f.region_code, f.year, f.month, f.revenue_m, f.quantity * p.unit_price AS cost
  FROM sales_facts f
  LEFT JOIN p ON f.product_code = p.product_code AND f.year * 100 + f.month BETWEEN p.from_key AND p.to_key),
g AS (
  SELECT region_code, year, month,
         CAST((sum(revenue_m) * 1000000 - sum(cost)) * 100 AS HUGEINT) AS net,
         CASE WHEN sum(cost) IS NOT NULL THEN CAST(sum(revenue_m) * 100000000 AS HUGEINT) END AS rev
  FROM m GROUP BY region_code, year, month),
w AS (
  SELECT *, sum(net) OVER x AS snet, sum(rev) OVER x AS srev
  FROM g WINDOW x AS (PARTITION BY region_code ORDER BY year NULLS FIRST, month NULLS FIRST
                      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT region_code, year, month, CAST(CAST(net AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN rev <> 0 THEN CAST(CAST(sign(net) * sign(rev) * ((abs(net) * 20000 + abs(rev)) // (2 * abs(rev)))
                                         AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS margin,
       CASE WHEN srev <> 0 THEN CAST(CAST(sign(snet) * sign(srev) * ((abs(snet) * 20000 + abs(srev)) // (2 * abs(srev)))
                                          AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) END AS trailing_margin
FROM w
