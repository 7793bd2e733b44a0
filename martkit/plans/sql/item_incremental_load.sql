-- Item model: day one whole, later days above the previous extract's mark, latest row per item key.
WITH marks AS (SELECT snapshot_day, max(updated_on) AS mark FROM item_snapshots GROUP BY snapshot_day),
taken AS (
  SELECT i.* FROM item_snapshots i LEFT JOIN marks m ON m.snapshot_day = i.snapshot_day - 1
  WHERE i.snapshot_day = (SELECT min(snapshot_day) FROM item_snapshots)
     OR m.mark IS NULL OR i.updated_on > m.mark),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_no, item_no, product_id, created_on
    ORDER BY updated_on DESC NULLS LAST, snapshot_day DESC, quantity DESC NULLS LAST,
             price DESC NULLS LAST) AS rn
  FROM taken)
SELECT order_no, item_no, product_id, quantity, price, created_on, updated_on
FROM ranked WHERE rn = 1
