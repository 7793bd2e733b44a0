-- Rows breaking each kind of declared constraint, per table.
SELECT 'sales_regions' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE region_code IS NULL) AS violating_rows FROM sales_regions
UNION ALL SELECT 'geo_continents' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE continent_code IS NULL) AS violating_rows FROM geo_continents
UNION ALL SELECT 'geo_countries' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE country_code IS NULL) AS violating_rows FROM geo_countries
UNION ALL SELECT 'geo_regions' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE region_code IS NULL OR country_code IS NULL) AS violating_rows FROM geo_regions
UNION ALL SELECT 'geo_cities' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE city_code IS NULL OR region_code IS NULL OR country_code IS NULL) AS violating_rows FROM geo_cities
UNION ALL SELECT 'header_snapshots' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE order_no IS NULL) AS violating_rows FROM header_snapshots
UNION ALL SELECT 'item_snapshots' AS table_name, 'not_null' AS "check", count(*) FILTER (WHERE order_no IS NULL OR item_no IS NULL) AS violating_rows FROM item_snapshots
UNION ALL SELECT 'sales_regions', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sales_regions GROUP BY region_code HAVING count(*) > 1)
UNION ALL SELECT 'geo_continents', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geo_continents GROUP BY continent_code HAVING count(*) > 1)
UNION ALL SELECT 'geo_countries', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geo_countries GROUP BY country_code HAVING count(*) > 1)
UNION ALL SELECT 'geo_regions', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geo_regions GROUP BY region_code, country_code HAVING count(*) > 1)
UNION ALL SELECT 'geo_cities', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM geo_cities GROUP BY city_code, region_code, country_code HAVING count(*) > 1)
UNION ALL SELECT 'header_snapshots', 'primary_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM header_snapshots GROUP BY snapshot_day, order_no HAVING count(*) > 1)
UNION ALL SELECT 'geo_countries', 'foreign_key', count(*) FROM geo_countries WHERE continent_code IS NOT NULL AND continent_code NOT IN (SELECT continent_code FROM geo_continents WHERE continent_code IS NOT NULL)
UNION ALL SELECT 'geo_cities', 'foreign_key', count(*) FROM geo_cities WHERE region_code IS NOT NULL AND region_code NOT IN (SELECT region_code FROM geo_regions WHERE region_code IS NOT NULL)
UNION ALL SELECT 'sales_regions', 'width', count(*) FILTER (WHERE coalesce(length(region_name) > 45, false)) FROM sales_regions
UNION ALL SELECT 'price_history', 'width', count(*) FILTER (WHERE coalesce(length(product_name) > 100, false) OR coalesce(length(valid_from) > 7, false) OR coalesce(length(valid_to) > 7, false)) FROM price_history
UNION ALL SELECT 'geo_continents', 'width', count(*) FILTER (WHERE coalesce(length(continent_name) > 45, false)) FROM geo_continents
UNION ALL SELECT 'geo_countries', 'width', count(*) FILTER (WHERE coalesce(length(country_name) > 45, false)) FROM geo_countries
UNION ALL SELECT 'geo_regions', 'width', count(*) FILTER (WHERE coalesce(length(region_name) > 45, false)) FROM geo_regions
UNION ALL SELECT 'geo_cities', 'width', count(*) FILTER (WHERE coalesce(length(city_name) > 45, false)) FROM geo_cities
UNION ALL SELECT 'header_snapshots', 'width', count(*) FILTER (WHERE coalesce(length(order_date) > 10, false) OR coalesce(length(created_on) > 10, false) OR coalesce(length(updated_on) > 10, false)) FROM header_snapshots
UNION ALL SELECT 'item_snapshots', 'width', count(*) FILTER (WHERE coalesce(length(created_on) > 10, false) OR coalesce(length(updated_on) > 10, false)) FROM item_snapshots
