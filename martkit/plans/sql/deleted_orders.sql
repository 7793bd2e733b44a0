-- Orders present in one header extract and missing from the next extract day.
WITH seen AS (SELECT order_no, snapshot_day, max(updated_on) AS last_updated_on FROM header_snapshots GROUP BY ALL),
days AS (SELECT DISTINCT snapshot_day FROM header_snapshots)
SELECT s.order_no, s.snapshot_day AS last_seen_day, s.last_updated_on,
       EXISTS (SELECT 1 FROM seen l WHERE l.order_no = s.order_no AND l.snapshot_day > s.snapshot_day + 1) AS reappeared
FROM seen s JOIN days d ON d.snapshot_day = s.snapshot_day + 1
WHERE NOT EXISTS (SELECT 1 FROM seen n WHERE n.order_no = s.order_no AND n.snapshot_day = s.snapshot_day + 1)
