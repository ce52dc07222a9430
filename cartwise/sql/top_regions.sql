-- the 47 most populous regions of the main country
WITH regions AS (
  SELECT country, iso2, admin_name, sum(population)::BIGINT AS population
  FROM world_cities
  WHERE admin_name IS NOT NULL AND country = (SELECT country_name FROM shopper_groups WHERE segment_code = 0 LIMIT 1)
  GROUP BY ALL
),
top AS (
  SELECT row_number() OVER (ORDER BY population DESC NULLS LAST, admin_name, iso2) - 1 AS rank, country, iso2, admin_name, population
  FROM regions QUALIFY rank < 47
)
SELECT * FROM top
