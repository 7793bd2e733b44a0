-- Header model: day one whole, later days above the previous extract's mark, latest row per key.
WITH marks AS (SELECT snapshot_day, max(updated_on) AS mark FROM header_snapshots GROUP BY snapshot_day),
taken AS (
  SELECT h.* FROM header_snapshots h LEFT JOIN marks m ON m.snapshot_day = h.snapshot_day - 1
  WHERE h.snapshot_day = (SELECT min(snapshot_day) FROM header_snapshots)
     OR m.mark IS NULL OR h.updated_on > m.mark),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_no, created_on
    ORDER BY updated_on DESC NULLS LAST, snapshot_day DESC, order_date DESC NULLS LAST,
             order_type DESC NULLS LAST, customer_id DESC NULLS LAST, shipping_type DESC NULLS LAST) AS rn
  FROM taken)
SELECT order_no, order_date, order_type, customer_id, shipping_type, created_on, updated_on
FROM ranked WHERE rn = 1
