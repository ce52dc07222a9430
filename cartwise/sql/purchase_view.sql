-- every fact line with its item, customer and segment labels
SELECT f.line_id, f.invoice, p.item_code, p.item_name, s.customer_code, s.customer_name, g.segment_code,
  g.country_code, g.country_name, g.region_name, f.purchase_date, f.quantity, f.unit_price, f.line_total
FROM purchase_facts f
LEFT JOIN products p ON p.item_id = f.item_id
LEFT JOIN shoppers s ON s.customer_id = f.customer_id
LEFT JOIN shopper_groups g ON g.segment_id = f.segment_id
