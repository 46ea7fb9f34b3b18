-- Extract lines whose upper-cased stock code is not a listed non-product code.
SELECT * FROM (
    SELECT 'archive' AS source, invoice, stock_code, description, quantity, invoice_date, price,
           CAST(customer_id AS BIGINT) AS customer_id, country
    FROM invoice_lines_archive
    UNION ALL
    SELECT 'current' AS source, invoice, stock_code, description, quantity, invoice_date, price,
           customer_id, country
    FROM invoice_lines
) t
WHERE upper(stock_code) NOT IN (SELECT upper(stock_code) FROM fee_codes)
