-- distinct lines filed in a later month than their invoice
WITH d AS (SELECT DISTINCT ON (export_file, sheet_name, row_no) * FROM export_lines),
m AS (
  SELECT *, CAST(substr(regexp_extract(export_file, 'export_(\d{6})', 1), 1, 4) AS INTEGER) * 12
          + CAST(substr(regexp_extract(export_file, 'export_(\d{6})', 1), 5, 2) AS INTEGER)
          - (year(invoice_date) * 12 + month(invoice_date)) AS months_late
  FROM d
)
SELECT export_file, sheet_name, row_no, invoice, invoice_date, CAST(months_late AS INTEGER) AS months_late
FROM m WHERE months_late > 0
