-- Latest change stamp, rows and NULL stamps of every header and item extract.
SELECT 'header_snapshots' AS table_name, snapshot_day, max(updated_on) AS max_updated_on, count(*) AS rows,
       count(*) FILTER (WHERE updated_on IS NULL) AS null_stamps
FROM header_snapshots GROUP BY snapshot_day
UNION ALL
SELECT 'item_snapshots', snapshot_day, max(updated_on), count(*), count(*) FILTER (WHERE updated_on IS NULL)
FROM item_snapshots GROUP BY snapshot_day
