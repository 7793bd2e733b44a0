-- Orders whose latest item stamp differs from their header's in the same extract.
WITH h AS (SELECT snapshot_day, order_no, max(updated_on) AS header_updated FROM header_snapshots GROUP BY ALL),
i AS (SELECT snapshot_day, order_no, max(updated_on) AS item_max_updated, min(updated_on) AS item_min_updated
      FROM item_snapshots GROUP BY ALL),
j AS (SELECT h.snapshot_day, h.order_no, header_updated, item_max_updated, item_min_updated,
             CASE WHEN item_max_updated > header_updated THEN 'items_ahead'
                  WHEN item_max_updated < header_updated THEN 'header_ahead' END AS direction
      FROM h JOIN i ON h.snapshot_day = i.snapshot_day AND h.order_no = i.order_no)
SELECT * FROM j WHERE direction IS NOT NULL
