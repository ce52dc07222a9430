-- recent baskets with their codes and the set of their descriptions
WITH rb AS (
  SELECT DISTINCT g.segment_code, f.customer_id, p.item_code, p.item_name
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
  WHERE f.quantity >= 1 AND f.purchase_date >= DATE '2024-10-01'
)
SELECT segment_code, customer_id, list_sort(list(DISTINCT item_code)) AS codes,
  coalesce(list_sort(list(DISTINCT item_name) FILTER (WHERE item_name IS NOT NULL)), []::VARCHAR[]) AS names
FROM rb GROUP BY segment_code, customer_id
