-- Direct children, all descendants and descendant cities of every node reachable from a top node.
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
reach AS (SELECT node_code, node_level FROM edges WHERE parent_code IS NULL
          UNION
          SELECT e.node_code, e.node_level FROM edges e
          JOIN reach r ON e.parent_code = r.node_code AND e.node_level = r.node_level + 1)
SELECT r.node_code, r.node_level,
       (SELECT count(*) FROM links l WHERE l.anc_code = r.node_code AND l.anc_level = r.node_level) AS children,
       (SELECT count(*) FROM pairs p WHERE p.anc_code = r.node_code AND p.anc_level = r.node_level) AS descendants,
       (SELECT count(*) FROM pairs p WHERE p.anc_code = r.node_code AND p.anc_level = r.node_level
                                      AND p.desc_level = 4) AS cities
FROM reach r
