-- Declared key values held by more than one row.
SELECT 'sales_regions' AS table_name, coalesce(CAST(region_code AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences FROM sales_regions GROUP BY region_code HAVING count(*) > 1
UNION ALL SELECT 'geo_continents' AS table_name, coalesce(CAST(continent_code AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences FROM geo_continents GROUP BY continent_code HAVING count(*) > 1
UNION ALL SELECT 'geo_countries' AS table_name, coalesce(CAST(country_code AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences FROM geo_countries GROUP BY country_code HAVING count(*) > 1
UNION ALL SELECT 'geo_regions' AS table_name, coalesce(CAST(region_code AS VARCHAR), 'NULL') || '|' || coalesce(CAST(country_code AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences FROM geo_regions GROUP BY region_code, country_code HAVING count(*) > 1
UNION ALL SELECT 'geo_cities' AS table_name, coalesce(CAST(city_code AS VARCHAR), 'NULL') || '|' || coalesce(CAST(region_code AS VARCHAR), 'NULL') || '|' || coalesce(CAST(country_code AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences FROM geo_cities GROUP BY city_code, region_code, country_code HAVING count(*) > 1
UNION ALL SELECT 'header_snapshots' AS table_name, coalesce(CAST(snapshot_day AS VARCHAR), 'NULL') || '|' || coalesce(CAST(order_no AS VARCHAR), 'NULL') AS key_value, count(*) AS occurrences FROM header_snapshots GROUP BY snapshot_day, order_no HAVING count(*) > 1
