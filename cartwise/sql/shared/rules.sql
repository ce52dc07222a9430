-- needs lb (segment_code, customer_id, item), the distinct items of all baskets, and share (num, den), the least support
nb AS (
  SELECT segment_code, count(DISTINCT customer_id) AS n,
    (count(DISTINCT customer_id) * any_value(num) + any_value(den) - 1) // any_value(den) AS need
  FROM lb, share GROUP BY segment_code HAVING count(DISTINCT customer_id) >= 20
),
f1 AS (
  SELECT segment_code, item FROM lb JOIN nb USING (segment_code) GROUP BY segment_code, item, need HAVING count(*) >= need
),
grow(segment_code, customer_id, items, last) AS (
  SELECT segment_code, customer_id, [item], item FROM lb JOIN f1 USING (segment_code, item)
  UNION ALL
  SELECT g.segment_code, g.customer_id, list_append(g.items, b.item), b.item
  FROM grow g
  JOIN lb b ON b.segment_code = g.segment_code AND b.customer_id = g.customer_id AND b.item > g.last
  JOIN nb ON nb.segment_code = g.segment_code
  QUALIFY count(*) OVER (PARTITION BY g.segment_code, g.items, b.item) >= nb.need
),
fs AS (
  SELECT segment_code, items, count(*) AS freq, any_value(n) AS n FROM grow JOIN nb USING (segment_code) GROUP BY segment_code, items
),
conf AS (
  SELECT s.segment_code, x.items AS antecedent, s.y, s.freq AS fxy, x.freq AS fx, one.freq AS fy, s.n
  FROM (SELECT segment_code, items, freq, n, unnest(items) AS y FROM fs WHERE len(items) >= 2) s
  JOIN fs x ON x.segment_code = s.segment_code AND x.items = list_filter(s.items, lambda e: e <> s.y)
  JOIN fs one ON one.segment_code = s.segment_code AND one.items = [s.y]
  WHERE s.freq * 5 >= 3 * x.freq
)
