-- Keys on which the joined incremental load and the latest extracts disagree.
WITH hm AS (SELECT snapshot_day, max(updated_on) AS mark FROM header_snapshots GROUP BY snapshot_day),
im AS (SELECT snapshot_day, max(updated_on) AS mark FROM item_snapshots GROUP BY snapshot_day),
j AS (
  SELECT h.snapshot_day AS d, h.order_no, item_no, product_id, i.created_on, i.updated_on,
         {'a': order_date, 'b': order_type, 'c': customer_id, 'd': shipping_type, 'e': h.created_on, 'f': h.updated_on} AS head,
         {'a': quantity, 'b': price, 'c': i.updated_on} AS item,
         h.snapshot_day = (SELECT min(snapshot_day) FROM (SELECT snapshot_day FROM header_snapshots UNION ALL SELECT snapshot_day FROM item_snapshots))
           OR hm.mark IS NULL OR h.updated_on > hm.mark OR im.mark IS NULL OR i.updated_on > im.mark AS taken
  FROM header_snapshots h JOIN item_snapshots i ON h.snapshot_day = i.snapshot_day AND h.order_no = i.order_no
  LEFT JOIN hm ON hm.snapshot_day = h.snapshot_day - 1 LEFT JOIN im ON im.snapshot_day = h.snapshot_day - 1),
sides AS (
  SELECT *, 'model' AS side FROM j WHERE taken
  UNION ALL SELECT *, 'source' FROM j WHERE d = (SELECT max(snapshot_day) FROM header_snapshots)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY side, order_no, item_no, product_id, created_on
    ORDER BY d DESC, updated_on DESC NULLS LAST, head.a DESC NULLS LAST, head.b DESC NULLS LAST, head.c DESC NULLS LAST,
             head.d DESC NULLS LAST, head.e DESC NULLS LAST, head.f DESC NULLS LAST, item.a DESC NULLS LAST, item.b DESC NULLS LAST) AS rn
  FROM sides),
paired AS (
  SELECT order_no, item_no, product_id, created_on, count(*) FILTER (side = 'model') AS in_model, count(*) FILTER (side = 'source') AS in_source,
         any_value(head) FILTER (side = 'model') IS DISTINCT FROM any_value(head) FILTER (side = 'source') AS head_differs,
         any_value(item) FILTER (side = 'model') IS DISTINCT FROM any_value(item) FILTER (side = 'source') AS item_differs
  FROM ranked WHERE rn = 1 GROUP BY ALL)
SELECT order_no, item_no, product_id, created_on,
       CASE WHEN in_model = 0 THEN 'missing' WHEN in_source = 0 THEN 'gone' ELSE 'stale' END AS status,
       CASE WHEN in_model = 1 AND in_source = 1 THEN head_differs END, CASE WHEN in_model = 1 AND in_source = 1 THEN item_differs END
FROM paired WHERE in_model = 0 OR in_source = 0 OR head_differs OR item_differs
