-- ten strongest rules per segment with descriptions
WITH RECURSIVE lb AS (
  SELECT DISTINCT g.segment_code, f.customer_id, p.item_code AS item
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
  WHERE f.quantity >= 1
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
ranked AS (
  SELECT *, fxy / fx AS confidence, (n * fxy)::DOUBLE / (fx * fy)::DOUBLE AS lift,
    row_number() OVER (PARTITION BY segment_code ORDER BY fxy / fx DESC, (n * fxy)::DOUBLE / (fx * fy)::DOUBLE DESC, antecedent, consequent) AS rank
  FROM conf
),
parts AS (
  SELECT segment_code, rank, unnest(antecedent) AS code, generate_subscripts(antecedent, 1) AS pos
  FROM ranked WHERE rank <= 10
),
names AS (
  SELECT pa.segment_code, pa.rank, list(p.item_name ORDER BY pa.pos) AS antecedent_names
  FROM parts pa LEFT JOIN products p ON p.item_code = pa.code
  GROUP BY pa.segment_code, pa.rank
)
SELECT r.segment_code, g.region_name AS segment_name, r.rank, r.antecedent, r.consequent, n.antecedent_names,
  pc.item_name AS consequent_name, r.confidence, r.lift
FROM ranked r
JOIN names n ON n.segment_code = r.segment_code AND n.rank = r.rank
LEFT JOIN products pc ON pc.item_code = r.consequent[1]
LEFT JOIN shopper_groups g ON g.segment_code = r.segment_code
WHERE r.rank <= 10
