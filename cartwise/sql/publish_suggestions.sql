-- published table after runs for 2024-12-21 (twice) and 2024-12-22
WITH RECURSIVE lb AS (
  SELECT DISTINCT g.segment_code, f.customer_id, p.item_code AS item
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
  WHERE f.quantity >= 1 AND g.segment_code IN (0, 1, 2, 3, 4, 6, 7, 10, 19, 22)
),
nb AS (
  SELECT segment_code, count(DISTINCT customer_id) AS n FROM lb GROUP BY segment_code
  HAVING count(DISTINCT customer_id) >= 20
),
f1 AS (
  SELECT b.segment_code, b.item FROM lb b JOIN nb USING (segment_code)
  GROUP BY b.segment_code, b.item, nb.n HAVING count(*) * 5 >= 1 * nb.n
),
grow(segment_code, customer_id, items, last) AS (
  SELECT b.segment_code, b.customer_id, [b.item], b.item
  FROM lb b JOIN f1 ON f1.segment_code = b.segment_code AND f1.item = b.item
  UNION ALL
  SELECT g.segment_code, g.customer_id, list_append(g.items, b.item), b.item
  FROM grow g
  JOIN lb b ON b.segment_code = g.segment_code AND b.customer_id = g.customer_id AND b.item > g.last
  JOIN nb ON nb.segment_code = g.segment_code
  QUALIFY count(*) OVER (PARTITION BY g.segment_code, g.items, b.item) * 5 >= 1 * nb.n
),
fs AS (
  SELECT g.segment_code, g.items, count(*) AS freq, any_value(nb.n) AS n
  FROM grow g JOIN nb USING (segment_code) GROUP BY g.segment_code, g.items
),
conf AS (
  SELECT s.segment_code, x.items AS antecedent, [s.y] AS consequent, s.freq AS fxy, x.freq AS fx,
         one.freq AS fy, s.n
  FROM (SELECT segment_code, items, freq, n, unnest(items) AS y FROM fs WHERE len(items) >= 2) s
  JOIN fs x ON x.segment_code = s.segment_code AND x.items = list_filter(s.items, lambda e: e <> s.y)
  JOIN fs one ON one.segment_code = s.segment_code AND one.items = [s.y]
  WHERE s.freq * 5 >= 3 * x.freq
),
rb AS (
  SELECT DISTINCT g.segment_code, f.customer_id, p.item_code AS item
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
  WHERE f.quantity >= 1 AND g.segment_code IN (0, 1, 2, 3, 4, 6, 7, 10, 19, 22) AND f.purchase_date >= DATE '2024-10-01'
),
rbl AS (SELECT segment_code, customer_id, list_sort(list(item)) AS items FROM rb GROUP BY segment_code, customer_id),
sug AS (
  SELECT DISTINCT b.segment_code, b.customer_id, c.consequent[1] AS y
  FROM rbl b JOIN conf c ON c.segment_code = b.segment_code AND list_has_all(b.items, c.antecedent)
  WHERE NOT list_contains(b.items, c.consequent[1])
),
scored AS (
  SELECT b.segment_code, b.customer_id, b.items,
         coalesce(list_sort(list(s.y) FILTER (WHERE s.y IS NOT NULL)), []::VARCHAR[]) AS suggestions
  FROM rbl b LEFT JOIN sug s ON s.segment_code = b.segment_code AND s.customer_id = b.customer_id
  GROUP BY b.segment_code, b.customer_id, b.items
),
report AS (
  SELECT sh.customer_code, sh.customer_name, s.segment_code, g.region_name AS segment_name,
    b.items AS bought_codes,
    coalesce((SELECT list_sort(list(DISTINCT p.item_name)) FROM products p WHERE list_contains(b.items, p.item_code) AND p.item_name IS NOT NULL), []::VARCHAR[]) AS bought_names,
    s.y AS suggested_code,
    (SELECT any_value(p.item_name) FROM products p WHERE p.item_code = s.y) AS suggested_name
  FROM sug s
  JOIN rbl b ON b.segment_code = s.segment_code AND b.customer_id = s.customer_id
  LEFT JOIN shoppers sh ON sh.customer_id = s.customer_id
  LEFT JOIN shopper_groups g ON g.segment_code = s.segment_code
)
SELECT *, DATE '2024-12-21' AS prediction_date FROM report
UNION ALL
SELECT *, DATE '2024-12-22' AS prediction_date FROM report
