-- main-country customers split into block segments
WITH lines AS (SELECT * FROM export_lines WHERE customer_id IS NOT NULL),
codes AS (
  SELECT country, row_number() OVER (ORDER BY export_file, sheet_name, row_no) - 1 AS country_code,
    export_file AS first_row_file, row_no AS first_row_no
  FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY export_file, sheet_name, row_no) AS k FROM lines)
  WHERE k = 1
),
main AS (SELECT country FROM lines GROUP BY country ORDER BY count(*) DESC, country LIMIT 1),
firsts AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_code, min((export_file, sheet_name, row_no)) AS first
  FROM lines WHERE country = (SELECT country FROM main) GROUP BY 1
),
numbered AS (SELECT customer_code, row_number() OVER (ORDER BY first) - 1 AS ordinal FROM firsts),
blocks AS (
  SELECT customer_code, ordinal,
    CASE WHEN ordinal < 300 THEN 0 WHEN ordinal < 600 THEN 40 WHEN ordinal < 1200 THEN 41
         WHEN ordinal < 1700 THEN 42 WHEN ordinal < 2335 THEN 43 WHEN ordinal < 2535 THEN 44
         WHEN ordinal < 2788 THEN 45 WHEN ordinal < 3088 THEN 46 WHEN ordinal < 3493 THEN 47
         WHEN ordinal < 3852 THEN 48 WHEN ordinal < 4035 THEN 49 END AS block_code
  FROM numbered WHERE ordinal < 4035
)
SELECT customer_code, ordinal, block_code FROM blocks
