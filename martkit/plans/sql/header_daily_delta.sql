-- Header rows each extract contributes before versions collapse.
WITH marks AS (SELECT snapshot_day, max(updated_on) AS mark FROM header_snapshots GROUP BY snapshot_day)
SELECT h.snapshot_day, h.order_no, h.order_date, h.order_type, h.customer_id, h.shipping_type, h.created_on,
       h.updated_on
FROM header_snapshots h LEFT JOIN marks m ON m.snapshot_day = h.snapshot_day - 1
WHERE h.snapshot_day = (SELECT min(snapshot_day) FROM header_snapshots) OR m.mark IS NULL OR h.updated_on > m.mark
