-- Rows of the latest header extract.
SELECT count(*) AS row_count FROM header_snapshots
WHERE snapshot_day = (SELECT max(snapshot_day) FROM header_snapshots)
