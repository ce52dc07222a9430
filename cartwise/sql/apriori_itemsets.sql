-- frequent sets of line baskets, support 0.3, segments with 20+ baskets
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
  GROUP BY b.segment_code, b.item, nb.n HAVING count(*) * 10 >= 3 * nb.n
),
grow(segment_code, customer_id, items, last) AS (
  SELECT b.segment_code, b.customer_id, [b.item], b.item
  FROM lb b JOIN f1 ON f1.segment_code = b.segment_code AND f1.item = b.item
  UNION ALL
  SELECT g.segment_code, g.customer_id, list_append(g.items, b.item), b.item
  FROM grow g
  JOIN lb b ON b.segment_code = g.segment_code AND b.customer_id = g.customer_id AND b.item > g.last
  JOIN nb ON nb.segment_code = g.segment_code
  QUALIFY count(*) OVER (PARTITION BY g.segment_code, g.items, b.item) * 10 >= 3 * nb.n
),
fs AS (
  SELECT g.segment_code, g.items, count(*) AS freq, any_value(nb.n) AS n
  FROM grow g JOIN nb USING (segment_code) GROUP BY g.segment_code, g.items
)
SELECT segment_code, items, freq, freq / n AS support FROM fs
