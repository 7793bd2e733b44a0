-- Joined header-item model refreshed when either side changed, latest day first per item key.
WITH hm AS (SELECT snapshot_day, max(updated_on) AS mark FROM header_snapshots GROUP BY snapshot_day),
im AS (SELECT snapshot_day, max(updated_on) AS mark FROM item_snapshots GROUP BY snapshot_day),
first_day AS (
  SELECT min(d) AS d FROM (SELECT snapshot_day AS d FROM header_snapshots
                           UNION ALL SELECT snapshot_day FROM item_snapshots)),
j AS (
  SELECT h.snapshot_day, h.order_no, h.order_date, h.order_type, h.customer_id, h.shipping_type,
         h.created_on AS head_created, h.updated_on AS head_updated,
         i.item_no, i.product_id, i.quantity, i.price, i.created_on, i.updated_on
  FROM header_snapshots h
  JOIN item_snapshots i ON h.snapshot_day = i.snapshot_day AND h.order_no = i.order_no
  LEFT JOIN hm ON hm.snapshot_day = h.snapshot_day - 1
  LEFT JOIN im ON im.snapshot_day = h.snapshot_day - 1
  WHERE h.snapshot_day = (SELECT d FROM first_day)
     OR hm.mark IS NULL OR h.updated_on > hm.mark
     OR im.mark IS NULL OR i.updated_on > im.mark),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_no, item_no, product_id, created_on
    ORDER BY snapshot_day DESC, updated_on DESC NULLS LAST, order_date DESC NULLS LAST,
             order_type DESC NULLS LAST, customer_id DESC NULLS LAST, shipping_type DESC NULLS LAST,
             head_created DESC NULLS LAST, head_updated DESC NULLS LAST, quantity DESC NULLS LAST,
             price DESC NULLS LAST) AS rn
  FROM j)
SELECT order_no, order_date, order_type, customer_id, shipping_type, head_created, head_updated,
       item_no, product_id, quantity, price, created_on, updated_on
FROM ranked WHERE rn = 1
