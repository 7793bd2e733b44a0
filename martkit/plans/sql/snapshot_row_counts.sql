-- Rows, distinct keys and exact duplicate rows of every extract.
SELECT 'header_snapshots' AS table_name, snapshot_day, count(*) AS rows, count(DISTINCT order_no) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM header_snapshots x WHERE x.snapshot_day = h.snapshot_day)) AS duplicate_rows
FROM header_snapshots h GROUP BY snapshot_day
UNION ALL
SELECT 'item_snapshots', snapshot_day, count(*), count(DISTINCT (order_no, item_no)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_snapshots x WHERE x.snapshot_day = i.snapshot_day))
FROM item_snapshots i GROUP BY snapshot_day
