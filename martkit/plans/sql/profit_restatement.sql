-- Region-months whose revenue or cost changes once the accepted lines of the revenue and price-master files are added.
WITH new_facts AS (SELECT file_name, line_no, region_code, product_code, year, month, revenue_m, quantity FROM (
  SELECT file_name, line_no, line, region_code, product_code, year, month, revenue_m, quantity, CASE WHEN n <> 6 THEN 'field_count' WHEN (f1 IS NOT NULL AND region_code IS NULL) OR (f2 IS NOT NULL AND product_code IS NULL) OR (f3 IS NOT NULL AND year IS NULL) OR (f4 IS NOT NULL AND month IS NULL) OR (f5 IS NOT NULL AND revenue_m IS NULL) OR (f6 IS NOT NULL AND quantity IS NULL) THEN 'bad_value' END AS reason
  FROM (
    SELECT *, CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS region_code, CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS product_code, CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS year, CASE WHEN regexp_full_match(f4, '-?[0-9]+') THEN TRY_CAST(f4 AS INTEGER) END AS month, CASE WHEN regexp_full_match(f5, '-?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(f5 AS DECIMAL(18,6)) END AS revenue_m, CASE WHEN regexp_full_match(f6, '-?[0-9]{1,10}') THEN TRY_CAST(f6 AS DECIMAL(10,0)) END AS quantity
    FROM (
      SELECT file_name, line_no, line, len(p) AS n,
         CASE WHEN p[1] IN ('', '\N') THEN NULL ELSE p[1] END AS f1,
         CASE WHEN p[2] IN ('', '\N') THEN NULL ELSE p[2] END AS f2,
         CASE WHEN p[3] IN ('', '\N') THEN NULL ELSE p[3] END AS f3,
         CASE WHEN p[4] IN ('', '\N') THEN NULL ELSE p[4] END AS f4,
         CASE WHEN p[5] IN ('', '\N') THEN NULL ELSE p[5] END AS f5,
         CASE WHEN p[6] IN ('', '\N') THEN NULL ELSE p[6] END AS f6
      FROM (
        SELECT file_name, line_no, line,
               string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS p
        FROM upload_lines WHERE regexp_matches(file_name, '^revenues_') AND line_no <> 1)))) WHERE reason IS NULL),
new_prices AS (SELECT file_name, line_no, product_code, product_name, unit_price, valid_from, valid_to FROM (
  SELECT file_name, line_no, line, product_code, product_name, unit_price, valid_from, valid_to, CASE WHEN n <> 5 THEN 'field_count' WHEN (f1 IS NOT NULL AND product_code IS NULL) OR (f3 IS NOT NULL AND unit_price IS NULL) THEN 'bad_value' END AS reason
  FROM (
    SELECT *, CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS product_code, f2 AS product_name, CASE WHEN regexp_full_match(f3, '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(f3 AS DECIMAL(12,2)) END AS unit_price, f4 AS valid_from, f5 AS valid_to
    FROM (
      SELECT file_name, line_no, line, len(p) AS n,
         CASE WHEN p[1] IN ('', '\N') THEN NULL ELSE p[1] END AS f1,
         CASE WHEN p[2] IN ('', '\N') THEN NULL ELSE p[2] END AS f2,
         CASE WHEN p[3] IN ('', '\N') THEN NULL ELSE p[3] END AS f3,
         CASE WHEN p[4] IN ('', '\N') THEN NULL ELSE p[4] END AS f4,
         CASE WHEN p[5] IN ('', '\N') THEN NULL ELSE p[5] END AS f5
      FROM (
        SELECT file_name, line_no, line,
               string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS p
        FROM upload_lines WHERE regexp_matches(file_name, '^productmaster_') AND line_no <> 1)))) WHERE reason IS NULL),
facts AS (
  SELECT s.state, f.* FROM (VALUES (0), (1)) s(state), (SELECT region_code, product_code, year, month, revenue_m, quantity FROM sales_facts) f
  UNION ALL SELECT 1, region_code, product_code, year, month, revenue_m, quantity FROM new_facts),
versions AS (
  SELECT state, product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_from AS DECIMAL(38,2)) * 100 AS INT) END AS f,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(CAST(valid_to AS DECIMAL(38,2)) * 100 AS INT) END AS t
  FROM (SELECT s.state, p.* FROM (VALUES (0), (1)) s(state), (SELECT product_code, unit_price, valid_from, valid_to FROM price_history) p
        UNION ALL SELECT 1, product_code, unit_price, valid_from, valid_to FROM new_prices)
  WHERE unit_price IS NOT NULL),
monthly AS (
  SELECT state, region_code, product_code, year, month, sum(revenue_m) AS revenue_m, sum(quantity) AS quantity FROM facts GROUP BY ALL),
prices AS (
  SELECT m.state, m.product_code, m.year, m.month, arg_max(v.unit_price, (v.f, v.unit_price)) AS unit_price
  FROM (SELECT DISTINCT state, product_code, year, month FROM monthly) m
  JOIN versions v ON v.state = m.state AND v.product_code = m.product_code AND m.year * 100 + m.month BETWEEN v.f AND v.t
  GROUP BY ALL),
months AS (
  SELECT region_code, year, month,
         sum(revenue_m) FILTER (state = 0) AS reported_revenue_m, sum(revenue_m) FILTER (state = 1) AS restated_revenue_m,
         sum(quantity * unit_price) FILTER (state = 0) AS reported_cost, sum(quantity * unit_price) FILTER (state = 1) AS restated_cost
  FROM monthly LEFT JOIN prices USING (state, product_code, year, month) GROUP BY ALL)
SELECT * FROM months
WHERE reported_revenue_m IS DISTINCT FROM restated_revenue_m OR reported_cost IS DISTINCT FROM restated_cost
