-- Type-2 history of order headers: runs of consecutive days with identical rows.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_no, snapshot_day
    ORDER BY updated_on DESC NULLS LAST, order_date DESC NULLS LAST, order_type DESC NULLS LAST,
             customer_id DESC NULLS LAST, shipping_type DESC NULLS LAST, created_on DESC NULLS LAST) AS rn
  FROM header_snapshots),
d AS (SELECT * FROM r WHERE rn = 1),
s AS (
  SELECT *, CASE WHEN lag(snapshot_day) OVER w = snapshot_day - 1
                  AND lag((order_date, order_type, customer_id, shipping_type, created_on, updated_on)) OVER w
                      IS NOT DISTINCT FROM (order_date, order_type, customer_id, shipping_type, created_on, updated_on)
                 THEN 0 ELSE 1 END AS start
  FROM d WINDOW w AS (PARTITION BY order_no ORDER BY snapshot_day)),
v AS (SELECT *, sum(start) OVER (PARTITION BY order_no ORDER BY snapshot_day ROWS UNBOUNDED PRECEDING) AS version FROM s)
SELECT order_no, CAST(version AS INTEGER) AS version, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day,
       max(snapshot_day) = (SELECT max(snapshot_day) FROM header_snapshots) AS is_current,
       order_date, order_type, customer_id, shipping_type, created_on, updated_on
FROM v GROUP BY order_no, version, order_date, order_type, customer_id, shipping_type, created_on, updated_on
