-- Orders with items but no header in the same extract.
SELECT i.snapshot_day, i.order_no, count(*) AS item_rows, count(DISTINCT i.item_no) AS distinct_items
FROM item_snapshots i
WHERE NOT EXISTS (SELECT 1 FROM header_snapshots h WHERE h.snapshot_day = i.snapshot_day AND h.order_no = i.order_no)
GROUP BY i.snapshot_day, i.order_no
