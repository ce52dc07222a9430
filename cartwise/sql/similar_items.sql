-- ten items most often bought by the same customers, for each item
WITH b AS (SELECT DISTINCT p.item_code AS item, f.customer_id FROM purchase_facts f JOIN products p USING (item_id) WHERE f.quantity >= 1),
n AS (SELECT item, count(*) AS n FROM b GROUP BY item),
pairs AS (
  SELECT x.item, y.item AS other, count(*) AS shared FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item <> y.item
  GROUP BY x.item, y.item
)
SELECT pairs.item AS item_code, other AS similar_code,
  row_number() OVER (PARTITION BY pairs.item ORDER BY (shared * shared)::DOUBLE / o.n DESC, other)::INT AS rank,
  shared, shared / sqrt(i.n::DOUBLE * o.n) AS similarity
FROM pairs JOIN n i ON i.item = pairs.item JOIN n o ON o.item = other
QUALIFY rank <= 10
