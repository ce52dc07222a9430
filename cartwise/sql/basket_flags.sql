-- 0/1 flag per customer and item of each of the ten segments
WITH c AS (
  SELECT g.segment_code, f.customer_id, p.item_code, f.quantity
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
  WHERE g.segment_code IN (0, 1, 2, 3, 4, 6, 7, 10, 19, 22)
),
net AS (SELECT segment_code, customer_id, item_code, sum(quantity) AS q FROM c GROUP BY ALL),
cu AS (SELECT DISTINCT segment_code, customer_id FROM c),
it AS (SELECT DISTINCT segment_code, item_code FROM c)
SELECT cu.segment_code, cu.customer_id, it.item_code, CASE WHEN coalesce(net.q, 0) >= 1 THEN 1 ELSE 0 END::INTEGER AS flag
FROM cu JOIN it ON it.segment_code = cu.segment_code
LEFT JOIN net ON net.segment_code = cu.segment_code AND net.customer_id = cu.customer_id AND net.item_code = it.item_code
