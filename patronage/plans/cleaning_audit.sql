-- Lines charged to the first cleaning rule they fail.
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
),
tagged AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'missing_customer'
                WHEN coalesce(starts_with(invoice, 'C'), false) THEN 'cancellation'
                WHEN coalesce(quantity <= 0, false) THEN 'nonpositive_quantity'
                WHEN upper(stock_code) IN (SELECT upper(stock_code) FROM fee_codes) THEN 'non_product'
                WHEN coalesce(price <= 0, false) THEN 'nonpositive_price' END AS reason
    FROM raw
),
judged AS (
    SELECT CASE WHEN row_number() OVER (
                    PARTITION BY invoice, stock_code, quantity, invoice_date, customer_id
                    ORDER BY src, rn) > 1 THEN 'duplicate'
                WHEN coalesce(invoice_date < TIMESTAMP '2009-12-01 00:00:00'
                              OR invoice_date > TIMESTAMP '2011-12-10 00:00:00', false)
                THEN 'out_of_range_date'
                ELSE 'output' END AS reason
    FROM tagged WHERE reason IS NULL
),
reasons AS (
    SELECT reason FROM tagged WHERE reason IS NOT NULL
    UNION ALL
    SELECT reason FROM judged
),
counts AS (SELECT reason, count(*) AS n FROM reasons GROUP BY 1),
steps AS (
    SELECT * FROM (VALUES ('input', 0), ('missing_customer', 1), ('cancellation', 2),
                          ('nonpositive_quantity', 3), ('non_product', 4), ('nonpositive_price', 5),
                          ('duplicate', 6), ('out_of_range_date', 7), ('output', 8)) v(step, i)
)
SELECT s.step,
       CAST(CASE WHEN s.step = 'input' THEN (SELECT count(*) FROM raw) ELSE coalesce(c.n, 0) END AS BIGINT) AS rows,
       CASE WHEN s.step = 'input' THEN (SELECT count(*) FROM raw) ELSE coalesce(c.n, 0) END
           * 1.0 / (SELECT count(*) FROM raw) AS share
FROM steps s LEFT JOIN counts c ON s.step = c.reason
ORDER BY s.i
