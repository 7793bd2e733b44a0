-- Values longer than the declared width, per column.
SELECT 'sales_regions' AS table_name, 'region_name' AS column_name, 45 AS width, count(*) FILTER (WHERE length(region_name) > 45) AS over_rows, CAST(max(length(region_name)) AS INTEGER) AS max_length FROM sales_regions
UNION ALL SELECT 'price_history' AS table_name, 'product_name' AS column_name, 100 AS width, count(*) FILTER (WHERE length(product_name) > 100) AS over_rows, CAST(max(length(product_name)) AS INTEGER) AS max_length FROM price_history
UNION ALL SELECT 'price_history' AS table_name, 'valid_from' AS column_name, 7 AS width, count(*) FILTER (WHERE length(valid_from) > 7) AS over_rows, CAST(max(length(valid_from)) AS INTEGER) AS max_length FROM price_history
UNION ALL SELECT 'price_history' AS table_name, 'valid_to' AS column_name, 7 AS width, count(*) FILTER (WHERE length(valid_to) > 7) AS over_rows, CAST(max(length(valid_to)) AS INTEGER) AS max_length FROM price_history
UNION ALL SELECT 'geo_continents' AS table_name, 'continent_name' AS column_name, 45 AS width, count(*) FILTER (WHERE length(continent_name) > 45) AS over_rows, CAST(max(length(continent_name)) AS INTEGER) AS max_length FROM geo_continents
UNION ALL SELECT 'geo_countries' AS table_name, 'country_name' AS column_name, 45 AS width, count(*) FILTER (WHERE length(country_name) > 45) AS over_rows, CAST(max(length(country_name)) AS INTEGER) AS max_length FROM geo_countries
UNION ALL SELECT 'geo_regions' AS table_name, 'region_name' AS column_name, 45 AS width, count(*) FILTER (WHERE length(region_name) > 45) AS over_rows, CAST(max(length(region_name)) AS INTEGER) AS max_length FROM geo_regions
UNION ALL SELECT 'geo_cities' AS table_name, 'city_name' AS column_name, 45 AS width, count(*) FILTER (WHERE length(city_name) > 45) AS over_rows, CAST(max(length(city_name)) AS INTEGER) AS max_length FROM geo_cities
UNION ALL SELECT 'header_snapshots' AS table_name, 'order_date' AS column_name, 10 AS width, count(*) FILTER (WHERE length(order_date) > 10) AS over_rows, CAST(max(length(order_date)) AS INTEGER) AS max_length FROM header_snapshots
UNION ALL SELECT 'header_snapshots' AS table_name, 'created_on' AS column_name, 10 AS width, count(*) FILTER (WHERE length(created_on) > 10) AS over_rows, CAST(max(length(created_on)) AS INTEGER) AS max_length FROM header_snapshots
UNION ALL SELECT 'header_snapshots' AS table_name, 'updated_on' AS column_name, 10 AS width, count(*) FILTER (WHERE length(updated_on) > 10) AS over_rows, CAST(max(length(updated_on)) AS INTEGER) AS max_length FROM header_snapshots
UNION ALL SELECT 'item_snapshots' AS table_name, 'created_on' AS column_name, 10 AS width, count(*) FILTER (WHERE length(created_on) > 10) AS over_rows, CAST(max(length(created_on)) AS INTEGER) AS max_length FROM item_snapshots
UNION ALL SELECT 'item_snapshots' AS table_name, 'updated_on' AS column_name, 10 AS width, count(*) FILTER (WHERE length(updated_on) > 10) AS over_rows, CAST(max(length(updated_on)) AS INTEGER) AS max_length FROM item_snapshots
