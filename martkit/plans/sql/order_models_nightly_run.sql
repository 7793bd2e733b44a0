-- Rows taken, keys inserted and updated, and model size after each extract day, for three models.
WITH hm AS (SELECT snapshot_day + 1 AS d, max(updated_on) AS mark FROM header_snapshots GROUP BY ALL),
im AS (SELECT snapshot_day + 1 AS d, max(updated_on) AS mark FROM item_snapshots GROUP BY ALL),
days AS (
  SELECT DISTINCT 'header' AS model, snapshot_day AS d FROM header_snapshots
  UNION SELECT DISTINCT 'item', snapshot_day FROM item_snapshots
  UNION SELECT 'joined', snapshot_day FROM header_snapshots UNION SELECT 'joined', snapshot_day FROM item_snapshots),
firsts AS (SELECT model, min(d) AS first_day FROM days GROUP BY ALL),
taken AS (
  SELECT 'header' AS model, h.snapshot_day AS d, {'o': order_no, 'c': created_on, 'i': NULL::INT, 'p': NULL::INT} AS k,
         [coalesce('1' || updated_on, '0'), lpad(h.snapshot_day::TEXT, 9, '0')] AS w,
         [order_date, order_type::TEXT, customer_id::TEXT, shipping_type::TEXT] AS v
  FROM header_snapshots h LEFT JOIN hm ON hm.d = h.snapshot_day
  WHERE h.snapshot_day = (SELECT first_day FROM firsts WHERE model = 'header') OR mark IS NULL OR updated_on > mark
  UNION ALL
  SELECT 'item', i.snapshot_day, {'o': order_no, 'c': created_on, 'i': item_no, 'p': product_id},
         [coalesce('1' || updated_on, '0'), lpad(i.snapshot_day::TEXT, 9, '0')],
         [coalesce(lpad(quantity::TEXT, 12, '0'), ''), coalesce(lpad(price::TEXT, 12, '0'), '')]
  FROM item_snapshots i LEFT JOIN im ON im.d = i.snapshot_day
  WHERE i.snapshot_day = (SELECT first_day FROM firsts WHERE model = 'item') OR mark IS NULL OR updated_on > mark
  UNION ALL
  SELECT 'joined', i.snapshot_day, {'o': i.order_no, 'c': i.created_on, 'i': item_no, 'p': product_id},
         [lpad(i.snapshot_day::TEXT, 9, '0'), coalesce('1' || i.updated_on, '0')],
         [coalesce(order_date, ''), coalesce(order_type::TEXT, ''), coalesce(lpad(customer_id::TEXT, 20, '0'), ''), coalesce(shipping_type::TEXT, ''),
          coalesce(h.created_on, ''), coalesce('1' || h.updated_on, ''), coalesce(lpad(quantity::TEXT, 12, '0'), ''), coalesce(lpad(price::TEXT, 12, '0'), '')]
  FROM header_snapshots h JOIN item_snapshots i ON h.snapshot_day = i.snapshot_day AND h.order_no = i.order_no
  LEFT JOIN hm ON hm.d = h.snapshot_day LEFT JOIN im ON im.d = i.snapshot_day
  WHERE h.snapshot_day = (SELECT first_day FROM firsts WHERE model = 'joined')
     OR hm.mark IS NULL OR h.updated_on > hm.mark OR im.mark IS NULL OR i.updated_on > im.mark),
daily AS (  -- a key's best row of each day, then the best so far
  SELECT model, d, k, count(*) AS n, max({'w': w, 'v': v}) AS best FROM taken GROUP BY ALL),
running AS (
  SELECT *, max(best) OVER (PARTITION BY model, k ORDER BY d) AS now,
         max(best) OVER (PARTITION BY model, k ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM daily),
changes AS (
  SELECT model, d, sum(n) AS rows_taken, count(*) FILTER (before IS NULL) AS inserted,
         count(*) FILTER (before IS NOT NULL AND (now.v IS DISTINCT FROM before.v
           OR now.w[CASE model WHEN 'joined' THEN 2 ELSE 1 END] <> before.w[CASE model WHEN 'joined' THEN 2 ELSE 1 END])) AS updated
  FROM running GROUP BY ALL)
SELECT model, days.d AS snapshot_day, coalesce(rows_taken, 0), coalesce(inserted, 0), coalesce(updated, 0),
       sum(coalesce(inserted, 0)) OVER (PARTITION BY model ORDER BY days.d) AS model_rows
FROM days LEFT JOIN changes USING (model, d)
