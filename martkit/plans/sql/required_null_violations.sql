-- NULL counts of every declared NOT NULL column.
SELECT 'sales_regions' AS table_name, 'region_code' AS column_name, count(*) FILTER (WHERE region_code IS NULL) AS null_rows FROM sales_regions
UNION ALL SELECT 'geo_continents', 'continent_code', count(*) FILTER (WHERE continent_code IS NULL) FROM geo_continents
UNION ALL SELECT 'geo_countries', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM geo_countries
UNION ALL SELECT 'geo_regions', 'region_code', count(*) FILTER (WHERE region_code IS NULL) FROM geo_regions
UNION ALL SELECT 'geo_regions', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM geo_regions
UNION ALL SELECT 'geo_cities', 'city_code', count(*) FILTER (WHERE city_code IS NULL) FROM geo_cities
UNION ALL SELECT 'geo_cities', 'region_code', count(*) FILTER (WHERE region_code IS NULL) FROM geo_cities
UNION ALL SELECT 'geo_cities', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM geo_cities
UNION ALL SELECT 'header_snapshots', 'order_no', count(*) FILTER (WHERE order_no IS NULL) FROM header_snapshots
UNION ALL SELECT 'item_snapshots', 'order_no', count(*) FILTER (WHERE order_no IS NULL) FROM item_snapshots
UNION ALL SELECT 'item_snapshots', 'item_no', count(*) FILTER (WHERE item_no IS NULL) FROM item_snapshots
