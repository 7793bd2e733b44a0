-- Per customer: current orders, their total and largest value.
WITH ocv AS (
  WITH last AS (SELECT max(snapshot_day) AS d FROM header_snapshots),
h AS (SELECT order_no, customer_id, row_number() OVER (PARTITION BY order_no
        ORDER BY updated_on DESC NULLS LAST, order_date DESC NULLS LAST, order_type DESC NULLS LAST,
                 customer_id DESC NULLS LAST, shipping_type DESC NULLS LAST, created_on DESC NULLS LAST) AS rn
      FROM header_snapshots WHERE snapshot_day = (SELECT d FROM last)),
i AS (SELECT DISTINCT order_no, item_no, product_id, quantity, price, created_on, updated_on
      FROM item_snapshots WHERE snapshot_day = (SELECT d FROM last)),
v AS (SELECT order_no, count(*) AS item_lines, sum(CAST(quantity AS BIGINT) * price) AS order_value FROM i GROUP BY order_no)
SELECT h.order_no, h.customer_id, coalesce(v.item_lines, 0) AS item_lines,
       CAST(coalesce(v.order_value, 0) AS BIGINT) AS order_value
FROM h LEFT JOIN v ON v.order_no = h.order_no WHERE h.rn = 1
)
SELECT customer_id, count(*) AS orders, CAST(sum(order_value) AS BIGINT) AS order_value, max(order_value) AS max_order_value FROM ocv GROUP BY customer_id
