-- distinct customers per country
SELECT country, count(DISTINCT customer_id) AS customers
FROM export_lines WHERE customer_id IS NOT NULL GROUP BY country
