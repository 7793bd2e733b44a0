-- Joined rows each extract day contributes, with the side that triggered them.
WITH hm AS (SELECT snapshot_day, max(updated_on) AS mark FROM header_snapshots GROUP BY snapshot_day),
im AS (SELECT snapshot_day, max(updated_on) AS mark FROM item_snapshots GROUP BY snapshot_day),
first_day AS (
  SELECT min(d) AS d FROM (SELECT snapshot_day AS d FROM header_snapshots
                           UNION ALL SELECT snapshot_day FROM item_snapshots)),
j AS (
  SELECT h.snapshot_day, h.order_no, h.order_date, h.order_type, h.customer_id, h.shipping_type,
         h.created_on AS head_created, h.updated_on AS head_updated,
         i.item_no, i.product_id, i.quantity, i.price, i.created_on, i.updated_on,
         h.snapshot_day = (SELECT d FROM first_day) AS is_first,
         hm.mark IS NULL OR coalesce(h.updated_on > hm.mark, false) AS hc,
         im.mark IS NULL OR coalesce(i.updated_on > im.mark, false) AS ic
  FROM header_snapshots h
  JOIN item_snapshots i ON h.snapshot_day = i.snapshot_day AND h.order_no = i.order_no
  LEFT JOIN hm ON hm.snapshot_day = h.snapshot_day - 1
  LEFT JOIN im ON im.snapshot_day = h.snapshot_day - 1)
SELECT snapshot_day,
       CASE WHEN is_first THEN 'full' WHEN hc AND ic THEN 'both' WHEN hc THEN 'header' ELSE 'item' END AS trigger,
       order_no, order_date, order_type, customer_id, shipping_type, head_created, head_updated,
       item_no, product_id, quantity, price, created_on, updated_on
FROM j WHERE is_first OR hc OR ic
