-- strongest rule behind each suggestion for recent baskets
WITH RECURSIVE
-- include shared/bought.sql
, lb AS (SELECT DISTINCT segment_code, customer_id, item FROM bought WHERE segment_code IN (0, 1, 2, 3, 4, 6, 7, 10, 19, 22)),
share AS (SELECT 1 AS num, 5 AS den),
-- include shared/rules.sql
, ranked AS (
  SELECT *, fxy / fx AS confidence, (n * fxy)::DOUBLE / (fx * fy)::DOUBLE AS lift,
    row_number() OVER (PARTITION BY segment_code ORDER BY fxy / fx DESC, (n * fxy)::DOUBLE / (fx * fy)::DOUBLE DESC, antecedent, y) AS rank
  FROM conf
),
recent AS (
  SELECT segment_code, customer_id, list(DISTINCT item) AS items FROM bought
  WHERE day >= DATE '2024-10-01' AND segment_code IN (0, 1, 2, 3, 4, 6, 7, 10, 19, 22) GROUP BY ALL
),
best AS (
  SELECT r.* EXCLUDE (segment_code), b.segment_code, b.customer_id
  FROM recent b JOIN ranked r ON r.segment_code = b.segment_code AND list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.y)
  QUALIFY row_number() OVER (PARTITION BY b.segment_code, b.customer_id, r.y ORDER BY r.rank) = 1
)
SELECT segment_code, customer_id, y AS item_code, (SELECT item_name FROM products WHERE item_code = y) AS item_name,
  antecedent AS because, named.because_names, confidence, lift,
  row_number() OVER (PARTITION BY segment_code, customer_id ORDER BY rank) AS position
FROM best JOIN (
  SELECT antecedent, list(item_name ORDER BY place) AS because_names
  FROM (SELECT antecedent, unnest(antecedent) AS code, generate_subscripts(antecedent, 1) AS place FROM (SELECT DISTINCT antecedent FROM conf))
  LEFT JOIN products ON item_code = code GROUP BY antecedent
) named USING (antecedent)
