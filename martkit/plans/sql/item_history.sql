-- Type-2 history of order items: runs of consecutive days with identical values.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_no, item_no, snapshot_day
    ORDER BY updated_on DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
             price DESC NULLS LAST, created_on DESC NULLS LAST) AS rn
  FROM item_snapshots),
d AS (SELECT * FROM r WHERE rn = 1),
s AS (
  SELECT *, CASE WHEN lag(snapshot_day) OVER w = snapshot_day - 1
                  AND lag((product_id, quantity, price, created_on, updated_on)) OVER w
                      IS NOT DISTINCT FROM (product_id, quantity, price, created_on, updated_on)
                 THEN 0 ELSE 1 END AS start
  FROM d WINDOW w AS (PARTITION BY order_no, item_no ORDER BY snapshot_day)),
v AS (SELECT *, sum(start) OVER (PARTITION BY order_no, item_no ORDER BY snapshot_day ROWS UNBOUNDED PRECEDING) AS version FROM s)
SELECT order_no, item_no, CAST(version AS INTEGER) AS version, min(snapshot_day) AS first_day,
       max(snapshot_day) AS last_day, max(snapshot_day) = (SELECT max(snapshot_day) FROM item_snapshots) AS is_current,
       product_id, quantity, price, created_on, updated_on
FROM v GROUP BY order_no, item_no, version, product_id, quantity, price, created_on, updated_on
