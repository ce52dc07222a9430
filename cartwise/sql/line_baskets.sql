-- items bought on a line with quantity >= 1 per segment and customer
WITH coded AS (
  SELECT g.segment_code, f.customer_id, p.item_code, f.quantity
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
)
SELECT segment_code, customer_id, list_sort(list(DISTINCT item_code)) AS items
FROM coded WHERE quantity >= 1 GROUP BY segment_code, customer_id
