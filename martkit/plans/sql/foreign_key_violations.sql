-- References with no parent for the two declared foreign keys.
SELECT 'geo_countries' AS child_table, 'continent_code' AS child_column, continent_code AS missing_code, count(*) AS rows
FROM geo_countries WHERE continent_code IS NOT NULL
  AND continent_code NOT IN (SELECT continent_code FROM geo_continents WHERE continent_code IS NOT NULL)
GROUP BY continent_code
UNION ALL
SELECT 'geo_cities', 'region_code', region_code, count(*)
FROM geo_cities WHERE region_code IS NOT NULL
  AND region_code NOT IN (SELECT region_code FROM geo_regions WHERE region_code IS NOT NULL)
GROUP BY region_code
