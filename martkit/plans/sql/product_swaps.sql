-- Items whose single product changed from one extract day to the next.
WITH s AS (
  SELECT snapshot_day, order_no, item_no,
         count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS n,
         max(product_id) AS p
  FROM item_snapshots GROUP BY snapshot_day, order_no, item_no)
SELECT c.snapshot_day, c.order_no, c.item_no, q.p AS old_product_id, c.p AS new_product_id
FROM s c JOIN s q ON q.order_no = c.order_no AND q.item_no = c.item_no AND q.snapshot_day = c.snapshot_day - 1
WHERE c.n = 1 AND q.n = 1 AND c.p IS DISTINCT FROM q.p
