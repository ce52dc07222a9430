-- valid distinct export lines with integer customer
SELECT invoice, stock_code, description, quantity, invoice_date, price, CAST(customer_id AS BIGINT) AS customer_id,
  country, export_file, sheet_name, row_no
FROM (SELECT DISTINCT ON (export_file, sheet_name, row_no) * FROM export_lines)
WHERE quantity <> 0 AND price >= 0 AND trim(stock_code) <> ''
