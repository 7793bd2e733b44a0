-- One row per city with its region, country and continent.
SELECT c.city_code, c.city_name, c.region_code, r.region_name, c.country_code, k.country_name,
       k.continent_code, t.continent_name
FROM geo_cities c
LEFT JOIN geo_regions r ON r.region_code = c.region_code AND r.country_code = c.country_code
LEFT JOIN geo_countries k ON k.country_code = c.country_code
LEFT JOIN geo_continents t ON t.continent_code = k.continent_code
