-- typed purchase lines with half-even rounded money
SELECT invoice, stock_code AS item_code, description AS item_name, quantity, CAST(invoice_date AS DATE) AS purchase_date,
  round_even(price * 100, 0) / 100 AS unit_price, round_even(price * quantity * 100, 0) / 100 AS line_total,
  CAST(customer_id AS BIGINT) AS customer_code, country, export_file, sheet_name, row_no
FROM export_lines WHERE customer_id IS NOT NULL
