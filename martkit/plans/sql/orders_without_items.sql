-- Orders whose header has no item row in the same extract.
SELECT h.snapshot_day, h.order_no, max(h.created_on) AS created_on
FROM header_snapshots h
WHERE NOT EXISTS (SELECT 1 FROM item_snapshots i WHERE i.snapshot_day = h.snapshot_day AND i.order_no = h.order_no)
GROUP BY h.snapshot_day, h.order_no
