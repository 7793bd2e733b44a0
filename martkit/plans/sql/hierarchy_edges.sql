-- Parent-child node list of the geography with node and parent names.
WITH nodes AS (
  SELECT CAST(continent_code AS VARCHAR) AS node_code, 1 AS node_level, CAST(NULL AS VARCHAR) AS parent_code,
         continent_name AS node_name FROM geo_continents
  UNION ALL
  SELECT CAST(country_code AS VARCHAR), 2, CAST(continent_code AS VARCHAR), country_name FROM geo_countries
  UNION ALL
  SELECT country_code || '-' || region_code, 3, CAST(country_code AS VARCHAR), region_name FROM geo_regions
  UNION ALL
  SELECT country_code || '-' || region_code || '-' || city_code, 4, country_code || '-' || region_code, city_name
  FROM geo_cities)
SELECT a.node_code, a.node_level, a.parent_code, a.node_level - 1 AS parent_level, a.node_name,
       b.node_name AS parent_name
FROM nodes a LEFT JOIN nodes b ON a.parent_code = b.node_code AND a.node_level = b.node_level + 1
