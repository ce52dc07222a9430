-- purchase lines of the ten segments from 2024-10-01 on
SELECT f.line_id, g.segment_code, f.customer_id, f.item_id, f.purchase_date, f.quantity
FROM purchase_facts f JOIN shopper_groups g ON g.segment_id = f.segment_id
WHERE g.segment_code IN (0, 1, 2, 3, 4, 6, 7, 10, 19, 22) AND f.quantity >= 1 AND f.purchase_date >= DATE '2024-10-01'
