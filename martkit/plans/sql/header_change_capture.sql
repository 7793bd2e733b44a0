-- Inserts, updates and deletes of orders between consecutive extract days.
WITH days AS (SELECT DISTINCT snapshot_day FROM header_snapshots),
sets AS (
  SELECT order_no, snapshot_day,
         list_sort(list_distinct(list((order_no, order_date, order_type, customer_id, shipping_type, created_on, updated_on)))) AS rows_set
  FROM header_snapshots GROUP BY order_no, snapshot_day),
top AS (
  SELECT order_no, snapshot_day, shipping_type, updated_on FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, snapshot_day
      ORDER BY updated_on DESC NULLS LAST, order_date DESC NULLS LAST, order_type DESC NULLS LAST,
               customer_id DESC NULLS LAST, shipping_type DESC NULLS LAST, created_on DESC NULLS LAST) AS rn
    FROM header_snapshots) WHERE rn = 1),
cur AS (SELECT s.*, t.shipping_type, t.updated_on FROM sets s JOIN top t USING (order_no, snapshot_day))
SELECT c.snapshot_day, c.order_no, CASE WHEN p.order_no IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       c.shipping_type, c.updated_on
FROM cur c LEFT JOIN cur p ON p.order_no = c.order_no AND p.snapshot_day = c.snapshot_day - 1
WHERE p.order_no IS NULL OR c.rows_set IS DISTINCT FROM p.rows_set
UNION ALL
SELECT d.snapshot_day, p.order_no, 'delete', p.shipping_type, p.updated_on
FROM cur p JOIN days d ON d.snapshot_day = p.snapshot_day + 1
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.order_no = p.order_no AND c.snapshot_day = d.snapshot_day)
