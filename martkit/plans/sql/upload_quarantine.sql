-- Every rejected data line of the four file kinds with its reason.
SELECT file_name, line_no, line, reason FROM (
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
        FROM upload_lines WHERE regexp_matches(file_name, '^revenues_') AND line_no <> 1)))) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, reason FROM (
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
        FROM upload_lines WHERE regexp_matches(file_name, '^productmaster_') AND line_no <> 1)))) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, line_no, line, TRY_CAST(regexp_extract(file_name, '^hd([0-9]+)_', 1) AS INTEGER) AS snapshot_day, order_no, order_date, order_type, customer_id, shipping_type, created_on, updated_on, CASE WHEN n <> 7 THEN 'field_count' WHEN f1 IS NULL THEN 'missing_required' WHEN (f1 IS NOT NULL AND order_no IS NULL) OR (f3 IS NOT NULL AND order_type IS NULL) OR (f4 IS NOT NULL AND customer_id IS NULL) OR (f5 IS NOT NULL AND shipping_type IS NULL) THEN 'bad_value' END AS reason
  FROM (
    SELECT *, CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS order_no, f2 AS order_date, CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS order_type, CASE WHEN regexp_full_match(f4, '-?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(f5, '-?[0-9]+') THEN TRY_CAST(f5 AS INTEGER) END AS shipping_type, f6 AS created_on, f7 AS updated_on
    FROM (
      SELECT file_name, line_no, line, len(p) AS n,
         CASE WHEN p[1] IN ('', '\N') THEN NULL ELSE p[1] END AS f1,
         CASE WHEN p[2] IN ('', '\N') THEN NULL ELSE p[2] END AS f2,
         CASE WHEN p[3] IN ('', '\N') THEN NULL ELSE p[3] END AS f3,
         CASE WHEN p[4] IN ('', '\N') THEN NULL ELSE p[4] END AS f4,
         CASE WHEN p[5] IN ('', '\N') THEN NULL ELSE p[5] END AS f5,
         CASE WHEN p[6] IN ('', '\N') THEN NULL ELSE p[6] END AS f6,
         CASE WHEN p[7] IN ('', '\N') THEN NULL ELSE p[7] END AS f7
      FROM (
        SELECT file_name, line_no, line,
               string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS p
        FROM upload_lines WHERE regexp_matches(file_name, '^hd([0-9]+)_') AND line_no <> 1)))) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, line_no, line, TRY_CAST(regexp_extract(file_name, '^id([0-9]+)_', 1) AS INTEGER) AS snapshot_day, order_no, item_no, product_id, quantity, price, created_on, updated_on, CASE WHEN n <> 7 THEN 'field_count' WHEN f1 IS NULL OR f2 IS NULL THEN 'missing_required' WHEN (f1 IS NOT NULL AND order_no IS NULL) OR (f2 IS NOT NULL AND item_no IS NULL) OR (f3 IS NOT NULL AND product_id IS NULL) OR (f4 IS NOT NULL AND quantity IS NULL) OR (f5 IS NOT NULL AND price IS NULL) THEN 'bad_value' END AS reason
  FROM (
    SELECT *, CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS order_no, CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS item_no, CASE WHEN regexp_full_match(f3, '-?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS product_id, CASE WHEN regexp_full_match(f4, '-?[0-9]+') THEN TRY_CAST(f4 AS INTEGER) END AS quantity, CASE WHEN regexp_full_match(f5, '-?[0-9]+') THEN TRY_CAST(f5 AS INTEGER) END AS price, f6 AS created_on, f7 AS updated_on
    FROM (
      SELECT file_name, line_no, line, len(p) AS n,
         CASE WHEN p[1] IN ('', '\N') THEN NULL ELSE p[1] END AS f1,
         CASE WHEN p[2] IN ('', '\N') THEN NULL ELSE p[2] END AS f2,
         CASE WHEN p[3] IN ('', '\N') THEN NULL ELSE p[3] END AS f3,
         CASE WHEN p[4] IN ('', '\N') THEN NULL ELSE p[4] END AS f4,
         CASE WHEN p[5] IN ('', '\N') THEN NULL ELSE p[5] END AS f5,
         CASE WHEN p[6] IN ('', '\N') THEN NULL ELSE p[6] END AS f6,
         CASE WHEN p[7] IN ('', '\N') THEN NULL ELSE p[7] END AS f7
      FROM (
        SELECT file_name, line_no, line,
               string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS p
        FROM upload_lines WHERE regexp_matches(file_name, '^id([0-9]+)_') AND line_no <> 1)))) WHERE reason IS NOT NULL
