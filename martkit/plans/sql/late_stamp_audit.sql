-- Changed or new rows a strict change-stamp filter misses.
SELECT * FROM (
WITH marks AS (SELECT snapshot_day, max(updated_on) AS mark FROM header_snapshots GROUP BY snapshot_day),
cand AS (
  SELECT x.*, m.mark FROM header_snapshots x JOIN marks m ON m.snapshot_day = x.snapshot_day - 1
  WHERE x.snapshot_day <> (SELECT min(snapshot_day) FROM header_snapshots) AND m.mark IS NOT NULL
    AND NOT coalesce(x.updated_on > m.mark, false)),
missed AS (
  SELECT * FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM header_snapshots p WHERE p.snapshot_day = c.snapshot_day - 1 AND p.order_no IS NOT DISTINCT FROM c.order_no AND p.order_date IS NOT DISTINCT FROM c.order_date AND p.order_type IS NOT DISTINCT FROM c.order_type AND p.customer_id IS NOT DISTINCT FROM c.customer_id AND p.shipping_type IS NOT DISTINCT FROM c.shipping_type AND p.created_on IS NOT DISTINCT FROM c.created_on AND p.updated_on IS NOT DISTINCT FROM c.updated_on))
SELECT 'header_snapshots' AS table_name, snapshot_day, coalesce(CAST(order_no AS VARCHAR), 'NULL') AS key_value,
       CASE WHEN EXISTS (SELECT 1 FROM header_snapshots p WHERE p.snapshot_day = m.snapshot_day - 1 AND p.order_no IS NOT DISTINCT FROM m.order_no)
            THEN 'changed' ELSE 'new' END AS kind,
       max(updated_on) AS updated_on, max(mark) AS previous_mark
FROM missed m GROUP BY snapshot_day, order_no
)
UNION ALL
SELECT * FROM (
WITH marks AS (SELECT snapshot_day, max(updated_on) AS mark FROM item_snapshots GROUP BY snapshot_day),
cand AS (
  SELECT x.*, m.mark FROM item_snapshots x JOIN marks m ON m.snapshot_day = x.snapshot_day - 1
  WHERE x.snapshot_day <> (SELECT min(snapshot_day) FROM item_snapshots) AND m.mark IS NOT NULL
    AND NOT coalesce(x.updated_on > m.mark, false)),
missed AS (
  SELECT * FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM item_snapshots p WHERE p.snapshot_day = c.snapshot_day - 1 AND p.order_no IS NOT DISTINCT FROM c.order_no AND p.item_no IS NOT DISTINCT FROM c.item_no AND p.product_id IS NOT DISTINCT FROM c.product_id AND p.quantity IS NOT DISTINCT FROM c.quantity AND p.price IS NOT DISTINCT FROM c.price AND p.created_on IS NOT DISTINCT FROM c.created_on AND p.updated_on IS NOT DISTINCT FROM c.updated_on))
SELECT 'item_snapshots' AS table_name, snapshot_day, coalesce(CAST(order_no AS VARCHAR), 'NULL') || '|' || coalesce(CAST(item_no AS VARCHAR), 'NULL') AS key_value,
       CASE WHEN EXISTS (SELECT 1 FROM item_snapshots p WHERE p.snapshot_day = m.snapshot_day - 1 AND p.order_no IS NOT DISTINCT FROM m.order_no AND p.item_no IS NOT DISTINCT FROM m.item_no)
            THEN 'changed' ELSE 'new' END AS kind,
       max(updated_on) AS updated_on, max(mark) AS previous_mark
FROM missed m GROUP BY snapshot_day, order_no, item_no
)
