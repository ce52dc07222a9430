-- items ranked by code with their first non-null description
WITH lines AS (SELECT * FROM export_lines WHERE customer_id IS NOT NULL),
codes AS (SELECT DISTINCT stock_code FROM lines),
named AS (
  SELECT stock_code, arg_min(description, (export_file, sheet_name, row_no)) AS item_name
  FROM lines WHERE description IS NOT NULL GROUP BY stock_code
)
SELECT row_number() OVER (ORDER BY c.stock_code) - 1 AS item_id, c.stock_code AS item_code, n.item_name
FROM codes c LEFT JOIN named n USING (stock_code)
