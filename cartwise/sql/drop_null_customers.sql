-- export lines with a customer
SELECT * FROM export_lines WHERE customer_id IS NOT NULL
