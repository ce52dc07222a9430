-- population by country, code and region
SELECT country, iso2, admin_name, sum(population)::BIGINT AS population, count(*) AS cities
FROM world_cities WHERE admin_name IS NOT NULL GROUP BY ALL
