-- Typed header snapshot rows, tagged with their extract day, from the header files.
SELECT file_name, line_no, snapshot_day, order_no, order_date, order_type, customer_id, shipping_type, created_on, updated_on FROM (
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
        FROM upload_lines WHERE regexp_matches(file_name, '^hd([0-9]+)_') AND line_no <> 1)))) WHERE reason IS NULL
