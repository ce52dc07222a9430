-- lines of segment 1
SELECT f.line_id, s.customer_code, p.item_code, f.purchase_date, f.quantity
FROM purchase_facts f
JOIN shopper_groups g ON g.segment_id = f.segment_id AND g.segment_code = 1
LEFT JOIN shoppers s ON s.customer_id = f.customer_id
LEFT JOIN products p ON p.item_id = f.item_id
