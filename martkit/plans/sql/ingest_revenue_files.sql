-- Typed facts from the accepted data lines of the revenue files.
SELECT file_name, line_no, region_code, product_code, year, month, revenue_m, quantity FROM (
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
        FROM upload_lines WHERE regexp_matches(file_name, '^revenues_') AND line_no <> 1)))) WHERE reason IS NULL
