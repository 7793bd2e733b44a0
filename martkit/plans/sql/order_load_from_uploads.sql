-- Joined header-item model from the accepted lines of the header and item files.
WITH header_snapshots AS (SELECT file_name, line_no, snapshot_day, order_no, order_date, order_type, customer_id, shipping_type, created_on, updated_on FROM (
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
        FROM upload_lines WHERE regexp_matches(file_name, '^hd([0-9]+)_') AND line_no <> 1)))) WHERE reason IS NULL),
item_snapshots AS (SELECT file_name, line_no, snapshot_day, order_no, item_no, product_id, quantity, price, created_on, updated_on FROM (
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
        FROM upload_lines WHERE regexp_matches(file_name, '^id([0-9]+)_') AND line_no <> 1)))) WHERE reason IS NULL),
hm AS (SELECT snapshot_day, max(updated_on) AS mark FROM header_snapshots GROUP BY snapshot_day),
im AS (SELECT snapshot_day, max(updated_on) AS mark FROM item_snapshots GROUP BY snapshot_day),
first_day AS (
  SELECT min(d) AS d FROM (SELECT snapshot_day AS d FROM header_snapshots
                           UNION ALL SELECT snapshot_day FROM item_snapshots)),
j AS (
  SELECT h.snapshot_day, h.order_no, h.order_date, h.order_type, h.customer_id, h.shipping_type,
         h.created_on AS head_created, h.updated_on AS head_updated,
         i.item_no, i.product_id, i.quantity, i.price, i.created_on, i.updated_on
  FROM header_snapshots h
  JOIN item_snapshots i ON h.snapshot_day = i.snapshot_day AND h.order_no = i.order_no
  LEFT JOIN hm ON hm.snapshot_day = h.snapshot_day - 1
  LEFT JOIN im ON im.snapshot_day = h.snapshot_day - 1
  WHERE h.snapshot_day = (SELECT d FROM first_day)
     OR hm.mark IS NULL OR h.updated_on > hm.mark
     OR im.mark IS NULL OR i.updated_on > im.mark),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_no, item_no, product_id, created_on
    ORDER BY snapshot_day DESC, updated_on DESC NULLS LAST, order_date DESC NULLS LAST,
             order_type DESC NULLS LAST, customer_id DESC NULLS LAST, shipping_type DESC NULLS LAST,
             head_created DESC NULLS LAST, head_updated DESC NULLS LAST, quantity DESC NULLS LAST,
             price DESC NULLS LAST) AS rn
  FROM j)
SELECT order_no, order_date, order_type, customer_id, shipping_type, head_created, head_updated,
       item_no, product_id, quantity, price, created_on, updated_on
FROM ranked WHERE rn = 1
