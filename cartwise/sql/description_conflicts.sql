-- codes with several descriptions and descriptions with several codes
WITH pairs AS (SELECT DISTINCT stock_code, description FROM export_lines WHERE description IS NOT NULL)
SELECT 'code' AS kind, stock_code AS value, list_sort(list(description)) AS others, count(*) AS n_others
FROM pairs GROUP BY stock_code HAVING count(*) >= 2
UNION ALL
SELECT 'description', description, list_sort(list(stock_code)), count(*)
FROM pairs GROUP BY description HAVING count(*) >= 2
