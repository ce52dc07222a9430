-- baskets, distinct items and largest basket per segment
WITH coded AS (
  SELECT g.segment_code, f.customer_id, p.item_code, f.quantity
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
),
b AS (SELECT segment_code, customer_id, count(DISTINCT item_code) AS size FROM coded WHERE quantity >= 1 GROUP BY ALL)
SELECT b.segment_code, count(*) AS baskets,
  (SELECT count(DISTINCT c.item_code) FROM coded c WHERE c.segment_code = b.segment_code AND c.quantity >= 1) AS items,
  max(size) AS largest
FROM b GROUP BY b.segment_code
