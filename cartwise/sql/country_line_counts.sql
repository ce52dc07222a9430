-- lines per country, ranked
SELECT country, count(*) AS lines, row_number() OVER (ORDER BY count(*) DESC, country) AS rank
FROM export_lines WHERE customer_id IS NOT NULL GROUP BY country
