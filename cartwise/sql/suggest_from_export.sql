-- suggestions from the raw export, with names
WITH RECURSIVE seg AS (
-- include segment_override.sql
),
shopper AS (
-- include customer_dimension.sql
),
item AS (
-- include item_dimension.sql
),
region AS (
-- include segment_dimension.sql
),
bought AS (
  SELECT DISTINCT s.segment_code, s.customer_code AS customer_id, l.stock_code AS item, l.invoice_date::DATE AS day
  FROM seg s JOIN export_lines l USING (export_file, sheet_name, row_no) WHERE l.quantity >= 1
),
lb AS (SELECT DISTINCT segment_code, customer_id, item FROM bought),
share AS (SELECT 1 AS num, 5 AS den),
-- include shared/rules.sql
, recent AS (
  SELECT segment_code, customer_id, list_sort(list(DISTINCT item)) AS items FROM bought WHERE day >= DATE '2024-10-01' GROUP BY ALL
),
names AS (
  SELECT segment_code, customer_id, list_sort(list(DISTINCT item_name)) AS names
  FROM (SELECT segment_code, customer_id, unnest(items) AS item_code FROM recent) JOIN item USING (item_code)
  WHERE item_name IS NOT NULL GROUP BY ALL
),
suggested AS (
  SELECT DISTINCT b.segment_code, b.customer_id, b.items, c.y
  FROM recent b JOIN conf c ON c.segment_code = b.segment_code AND list_has_all(b.items, c.antecedent) AND NOT list_contains(b.items, c.y)
)
SELECT s.customer_id AS customer_code, customer_name, s.segment_code, region_name AS segment_name, items AS bought_codes,
  coalesce(names, []) AS bought_names, y AS suggested_code, item_name AS suggested_name, DATE '2024-12-21' AS prediction_date
FROM suggested s LEFT JOIN names USING (segment_code, customer_id) LEFT JOIN item ON item_code = y
LEFT JOIN shopper ON shopper.customer_code = s.customer_id LEFT JOIN region ON region.segment_code = s.segment_code
