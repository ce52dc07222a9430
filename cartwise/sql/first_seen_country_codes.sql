-- countries numbered by first appearance
WITH lines AS (SELECT * FROM export_lines WHERE customer_id IS NOT NULL),
codes AS (
  SELECT country, row_number() OVER (ORDER BY export_file, sheet_name, row_no) - 1 AS country_code,
    export_file AS first_row_file, row_no AS first_row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY export_file, sheet_name, row_no) AS k FROM lines)
  WHERE k = 1
)
SELECT * FROM codes
