-- type and non-null count of each export column
SELECT column_name, data_type, non_null, (SELECT count(*) FROM export_lines) AS rows
FROM (VALUES
  ('invoice', 'string', (SELECT count(invoice) FROM export_lines)),
  ('stock_code', 'string', (SELECT count(stock_code) FROM export_lines)),
  ('description', 'string', (SELECT count(description) FROM export_lines)),
  ('quantity', 'bigint', (SELECT count(quantity) FROM export_lines)),
  ('invoice_date', 'timestamp_ntz', (SELECT count(invoice_date) FROM export_lines)),
  ('price', 'double', (SELECT count(price) FROM export_lines)),
  ('customer_id', 'double', (SELECT count(customer_id) FROM export_lines)),
  ('country', 'string', (SELECT count(country) FROM export_lines)),
  ('export_file', 'string', (SELECT count(export_file) FROM export_lines)),
  ('sheet_name', 'string', (SELECT count(sheet_name) FROM export_lines)),
  ('row_no', 'bigint', (SELECT count(row_no) FROM export_lines))
) AS t(column_name, data_type, non_null)
