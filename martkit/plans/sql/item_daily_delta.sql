-- Item rows each extract contributes before versions collapse.
WITH marks AS (SELECT snapshot_day, max(updated_on) AS mark FROM item_snapshots GROUP BY snapshot_day)
SELECT i.snapshot_day, i.order_no, i.item_no, i.product_id, i.quantity, i.price, i.created_on, i.updated_on
FROM item_snapshots i LEFT JOIN marks m ON m.snapshot_day = i.snapshot_day - 1
WHERE i.snapshot_day = (SELECT min(snapshot_day) FROM item_snapshots) OR m.mark IS NULL OR i.updated_on > m.mark
