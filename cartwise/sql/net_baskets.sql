-- items with net quantity >= 1 per segment and customer
WITH coded AS (
  SELECT g.segment_code, f.customer_id, p.item_code, f.quantity
  FROM purchase_facts f
  JOIN shopper_groups g ON g.segment_id = f.segment_id
  JOIN products p ON p.item_id = f.item_id
),
net AS (SELECT segment_code, customer_id, item_code, sum(quantity) AS q FROM coded GROUP BY ALL)
SELECT segment_code, customer_id,
  coalesce(list_sort(list(item_code) FILTER (WHERE q >= 1)), []::VARCHAR[]) AS items
FROM net GROUP BY segment_code, customer_id
