-- share of each segment's baskets containing each item
WITH lb AS (
  SELECT DISTINCT g.segment_code, f.customer_id, p.item_code
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
  WHERE f.quantity >= 1
),
n AS (SELECT segment_code, count(DISTINCT customer_id) AS segment_baskets FROM lb GROUP BY 1)
SELECT lb.segment_code, lb.item_code, count(*) AS baskets, count(*) / any_value(n.segment_baskets) AS support,
  any_value(n.segment_baskets) AS segment_baskets
FROM lb JOIN n USING (segment_code) GROUP BY lb.segment_code, lb.item_code
