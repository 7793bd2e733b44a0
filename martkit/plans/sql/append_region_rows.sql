-- The region table followed by the two seed rows.
SELECT region_code, region_name FROM sales_regions
UNION ALL SELECT 1001, 'Central'
UNION ALL SELECT 2001, 'Midwest'
