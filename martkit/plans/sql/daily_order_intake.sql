-- Orders created per date and how many are missing from the latest extract.
WITH created AS (SELECT DISTINCT created_on, order_no FROM header_snapshots),
cur AS (SELECT DISTINCT order_no FROM header_snapshots
        WHERE snapshot_day = (SELECT max(snapshot_day) FROM header_snapshots))
SELECT c.created_on, count(*) AS orders, count(cur.order_no) AS still_present,
       count(*) - count(cur.order_no) AS removed
FROM created c LEFT JOIN cur ON c.order_no = cur.order_no
GROUP BY c.created_on
