-- Both extracts unioned by column name; archive customer ids become bigint.
SELECT 'archive' AS source, invoice, stock_code, description, quantity, invoice_date, price,
       CAST(customer_id AS BIGINT) AS customer_id, country
FROM invoice_lines_archive
UNION ALL
SELECT 'current' AS source, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country
FROM invoice_lines
