-- Current orders with their value and the cost at the unit prices of the month they were created in.
WITH versions AS (
  SELECT product_code, unit_price,
         CASE WHEN regexp_full_match(valid_from, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(CAST(valid_from AS DECIMAL(18,2)) * 100 AS INT) END AS f,
         CASE WHEN regexp_full_match(valid_to, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(CAST(valid_to AS DECIMAL(18,2)) * 100 AS INT) END AS t
  FROM price_history WHERE unit_price IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY updated_on DESC NULLS LAST) AS rn
  FROM header_snapshots WHERE snapshot_day = (SELECT max(snapshot_day) FROM header_snapshots)),
orders AS (
  SELECT order_no, customer_id,
         CASE WHEN regexp_full_match(created_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(created_on[1:4] || created_on[6:7] AS INT) END AS m
  FROM ranked WHERE rn = 1),
lines AS (
  SELECT DISTINCT * FROM item_snapshots WHERE snapshot_day = (SELECT max(snapshot_day) FROM header_snapshots)),
priced AS (
  SELECT o.*, l.order_no IS NOT NULL AS line, l.quantity, l.quantity::BIGINT * l.price AS value,
         (SELECT unit_price FROM versions v WHERE v.product_code = l.product_id AND o.m BETWEEN v.f AND v.t
          ORDER BY v.f DESC, unit_price DESC LIMIT 1) AS unit_price
  FROM orders o LEFT JOIN lines l ON l.order_no = o.order_no)
SELECT order_no, customer_id, coalesce(sum(value), 0) AS order_value,
       sum(value) FILTER (unit_price IS NOT NULL) AS costed_value,
       sum(quantity * unit_price) FILTER (value IS NOT NULL) AS cost,
       sum(value) FILTER (unit_price IS NOT NULL) - sum(quantity * unit_price) FILTER (value IS NOT NULL) AS profit,
       count(*) FILTER (line AND (value IS NULL OR unit_price IS NULL)) AS uncosted_lines
FROM priced GROUP BY order_no, customer_id
