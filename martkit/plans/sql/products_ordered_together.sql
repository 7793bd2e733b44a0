-- Pairs of products in orders of the latest item extract, with counts and lift.
WITH held AS (
  SELECT DISTINCT order_no, product_id AS p FROM item_snapshots
  WHERE product_id IS NOT NULL AND snapshot_day = (SELECT max(snapshot_day) FROM item_snapshots)),
singles AS (SELECT p, count(*) AS n FROM held GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS n
  FROM held a JOIN held b ON a.order_no = b.order_no AND a.p < b.p GROUP BY ALL)
SELECT product_a, product_b, pairs.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       pairs.n::DOUBLE * (SELECT count(DISTINCT order_no) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN singles a ON a.p = product_a JOIN singles b ON b.p = product_b
