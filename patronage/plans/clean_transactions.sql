-- Clean purchase lines.
WITH raw AS (
    SELECT 'archive' AS source, 0 AS src, row_number() OVER () AS rn,
           invoice, stock_code, description, quantity, invoice_date, price,
           CAST(customer_id AS BIGINT) AS customer_id, country
    FROM invoice_lines_archive
    UNION ALL
    SELECT 'current' AS source, 1 AS src, row_number() OVER () AS rn,
           invoice, stock_code, description, quantity, invoice_date, price,
           customer_id, country
    FROM invoice_lines
),
kept AS (
    SELECT * FROM raw
    WHERE customer_id IS NOT NULL
      AND NOT coalesce(starts_with(invoice, 'C'), false)
      AND NOT coalesce(quantity <= 0, false)
      AND upper(stock_code) NOT IN (SELECT upper(stock_code) FROM fee_codes)
      AND NOT coalesce(price <= 0, false)
      AND NOT coalesce(invoice_date < TIMESTAMP '2009-12-01 00:00:00'
                       OR invoice_date > TIMESTAMP '2011-12-10 00:00:00', false)
),
clean AS (
    SELECT invoice, stock_code, description, quantity, invoice_date,
           CAST(price AS DECIMAL(18, 4)) AS price, customer_id, country,
           CAST(quantity * CAST(price AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) AS total_amount
    FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY invoice, stock_code, quantity, invoice_date, customer_id
        ORDER BY src, rn) = 1
),
prepared AS (
    SELECT *,
           CASE WHEN CAST(invoice_date AS DATE) <= DATE '2011-06-30' THEN 'calibration'
                WHEN CAST(invoice_date AS DATE) BETWEEN DATE '2011-07-01' AND DATE '2011-12-09'
                THEN 'holdout' END AS period
    FROM clean
)
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, total_amount
FROM clean
