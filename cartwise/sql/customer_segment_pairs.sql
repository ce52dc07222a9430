-- each customer's segments with labels and dates
SELECT f.customer_id, s.customer_code, s.customer_name, g.segment_code, g.region_name AS segment_name,
  min(f.purchase_date) AS first_date, max(f.purchase_date) AS last_date, count(*) AS lines
FROM purchase_facts f
LEFT JOIN shoppers s ON s.customer_id = f.customer_id
LEFT JOIN shopper_groups g ON g.segment_id = f.segment_id
GROUP BY f.customer_id, f.segment_id, s.customer_code, s.customer_name, g.segment_code, g.region_name
