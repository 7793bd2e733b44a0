-- Nodes naming a parent missing one level up, with their descendant counts.
WITH RECURSIVE nodes AS (
  SELECT CAST(continent_code AS VARCHAR) AS node_code, 1 AS node_level, CAST(NULL AS VARCHAR) AS parent_code,
         continent_name AS node_name FROM geo_continents
  UNION ALL
  SELECT CAST(country_code AS VARCHAR), 2, CAST(continent_code AS VARCHAR), country_name FROM geo_countries
  UNION ALL
  SELECT country_code || '-' || region_code, 3, CAST(country_code AS VARCHAR), region_name FROM geo_regions
  UNION ALL
  SELECT country_code || '-' || region_code || '-' || city_code, 4, country_code || '-' || region_code, city_name
  FROM geo_cities),
edges AS (
  SELECT a.node_code, a.node_level, a.parent_code, a.node_level - 1 AS parent_level, a.node_name,
         b.node_name AS parent_name
  FROM nodes a LEFT JOIN nodes b ON a.parent_code = b.node_code AND a.node_level = b.node_level + 1),
links AS (SELECT DISTINCT parent_code AS anc_code, node_level - 1 AS anc_level, node_code AS desc_code,
                          node_level AS desc_level FROM edges WHERE parent_code IS NOT NULL),
pairs AS (SELECT * FROM links
          UNION
          SELECT l.anc_code, l.anc_level, p.desc_code, p.desc_level
          FROM pairs p JOIN links l ON l.desc_code = p.anc_code AND l.desc_level = p.anc_level),
orphans AS (
  SELECT DISTINCT e.node_code, e.node_level, e.parent_code FROM edges e
  WHERE e.parent_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM edges x WHERE x.node_code = e.parent_code AND x.node_level = e.node_level - 1))
SELECT o.node_code, o.node_level, o.parent_code,
       (SELECT count(*) FROM pairs p WHERE p.anc_code = o.node_code AND p.anc_level = o.node_level) AS descendants
FROM orphans o
