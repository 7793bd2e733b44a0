-- Typed price rows from the accepted data lines of the price-master files.
SELECT file_name, line_no, product_code, product_name, unit_price, valid_from, valid_to FROM (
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
        FROM upload_lines WHERE regexp_matches(file_name, '^productmaster_') AND line_no <> 1)))) WHERE reason IS NULL
