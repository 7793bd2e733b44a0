-- Inserts, updates and deletes of order items between consecutive extract days.
WITH days AS (SELECT DISTINCT snapshot_day FROM item_snapshots),
cur AS (
  SELECT order_no, item_no, snapshot_day,
         list_sort(list_distinct(list((order_no, item_no, product_id, quantity, price, created_on, updated_on)))) AS rows_set,
         list_sort(list_distinct(list(product_id))) AS products
  FROM item_snapshots GROUP BY order_no, item_no, snapshot_day)
SELECT c.snapshot_day, c.order_no, c.item_no,
       CASE WHEN p.order_no IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       p.order_no IS NOT NULL AND c.products IS DISTINCT FROM p.products AS product_changed
FROM cur c LEFT JOIN cur p ON p.order_no = c.order_no AND p.item_no = c.item_no AND p.snapshot_day = c.snapshot_day - 1
WHERE p.order_no IS NULL OR c.rows_set IS DISTINCT FROM p.rows_set
UNION ALL
SELECT d.snapshot_day, p.order_no, p.item_no, 'delete', false
FROM cur p JOIN days d ON d.snapshot_day = p.snapshot_day + 1
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.order_no = p.order_no AND c.item_no = p.item_no
                  AND c.snapshot_day = d.snapshot_day)
