-- Confusion of p_alive > 0.5 against any holdout revenue.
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
calibration AS (
    SELECT * FROM prepared WHERE period = 'calibration'
),
days AS (
    SELECT customer_id, CAST(invoice_date AS DATE) AS day,
           sum(coalesce(total_amount, 0)) AS spend
    FROM calibration WHERE invoice_date IS NOT NULL
    GROUP BY 1, 2
),
rfm AS (
    SELECT customer_id,
           count(*) - 1 AS frequency,
           date_diff('day', min(day), max(day)) AS recency,
           date_diff('day', min(day), DATE '2011-06-30') AS "T",
           CASE WHEN count(*) > 1
                THEN CAST(sum(spend) - arg_min(spend, day) AS DOUBLE) / (count(*) - 1)
                ELSE 0.0 END AS monetary_value
    FROM days GROUP BY 1
),
invoices AS (
    SELECT customer_id, invoice, min(invoice_date) AS invoice_time,
           CAST(sum(coalesce(total_amount, 0)) AS DOUBLE) AS total_value,
           count(DISTINCT stock_code) AS n_items
    FROM calibration GROUP BY 1, 2
),
seq AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id ORDER BY invoice_time, invoice) AS k,
           lag(invoice_time) OVER (PARTITION BY customer_id ORDER BY invoice_time, invoice) AS prev_time,
           min(invoice_time) OVER (PARTITION BY customer_id) AS first_time,
           max(invoice_time) OVER (PARTITION BY customer_id) AS last_time
    FROM invoices
),
seq_gaps AS (
    SELECT *,
           CAST(floor(date_diff('microsecond', prev_time, invoice_time) / 86400000000.0) AS DOUBLE) AS gap,
           2 * date_diff('microsecond', first_time, invoice_time)
               > date_diff('microsecond', first_time, last_time) AS later
    FROM seq
),
inv_feat AS (
    SELECT customer_id,
           count(*) AS n_orders,
           avg(n_items) AS avg_basket_size,
           avg(total_value) AS avg_basket_value,
           max(total_value) AS max_single_transaction,
           CAST(floor(date_diff('microsecond', max(invoice_time), TIMESTAMP '2011-07-01 00:00:00') / 86400000000.0) AS BIGINT) AS days_since_last_purchase,
           1.0 - floor(date_diff('microsecond', max(invoice_time), TIMESTAMP '2011-07-01 00:00:00') / 86400000000.0)
               / greatest(floor(date_diff('microsecond', min(invoice_time), TIMESTAMP '2011-07-01 00:00:00') / 86400000000.0), 1) AS lifecycle_stage,
           avg(CASE WHEN isodow(invoice_time) >= 6 THEN 1.0 ELSE 0.0 END) AS weekend_purchase_ratio,
           coalesce(avg(gap), 0.0) AS inter_purchase_time_mean,
           CASE WHEN count(gap) >= 2 THEN stddev_pop(gap) ELSE 0.0 END AS inter_purchase_time_std,
           CASE WHEN count(gap) >= 2 THEN regr_slope(gap, k) ELSE 0.0 END AS inter_purchase_time_trend,
           CASE WHEN count(*) > 1 THEN regr_slope(total_value, k) ELSE 0.0 END AS monetary_trend,
           CASE WHEN count(*) > 1 AND avg(total_value) > 0
                THEN stddev_pop(total_value) / avg(total_value) ELSE 0.0 END AS monetary_cv,
           CASE WHEN count(*) > 1 THEN regr_slope(n_items, k) ELSE 0.0 END AS basket_size_trend,
           CASE WHEN count(*) = 1 THEN 1.0
                ELSE count(*) FILTER (WHERE later) * 1.0 / (count(*) - count(*) FILTER (WHERE later)) END
               AS purchase_velocity_recent_vs_early
    FROM seq_gaps GROUP BY 1
),
cat AS (
    SELECT customer_id, substr(stock_code, 1, 2) AS category,
           CAST(sum(coalesce(total_amount, 0)) AS DOUBLE) AS spend
    FROM calibration GROUP BY 1, 2
),
cat_feat AS (
    SELECT customer_id, count(*) AS category_breadth,
           coalesce(sum(spend * spend) / nullif(sum(spend) * sum(spend), 0), 0.0) AS category_concentration
    FROM cat GROUP BY 1
),
behavior AS (
    SELECT i.customer_id, n_orders, avg_basket_size, avg_basket_value, max_single_transaction,
           days_since_last_purchase, lifecycle_stage, weekend_purchase_ratio,
           category_breadth, category_concentration,
           inter_purchase_time_mean, inter_purchase_time_std, inter_purchase_time_trend,
           monetary_trend, monetary_cv, basket_size_trend, purchase_velocity_recent_vs_early
    FROM inv_feat i JOIN cat_feat c ON i.customer_id = c.customer_id
),
holdout AS (
    SELECT customer_id, count(DISTINCT invoice) AS n, sum(total_amount) AS rev
    FROM prepared WHERE period = 'holdout' GROUP BY 1
),
actuals AS (
    SELECT c.customer_id,
           CAST(coalesce(h.n, 0) AS BIGINT) AS holdout_frequency,
           CAST(coalesce(h.rev, 0) AS DECIMAL(38, 4)) AS holdout_revenue
    FROM (SELECT DISTINCT customer_id FROM calibration) c
    LEFT JOIN holdout h ON c.customer_id = h.customer_id
),
alive AS (
    -- p_alive under the fixed check parameters r = 0.5, alpha = 60, a = 0.8, b = 2.5.
    SELECT r.customer_id, r.frequency, r.monetary_value, a.holdout_frequency, a.holdout_revenue,
           CASE WHEN r.frequency > 0
                THEN 1.0 / (1.0 + exp(ln(0.8) - ln(2.5 + r.frequency - 1)
                                      + (0.5 + r.frequency) * (ln(60.0 + r."T") - ln(60.0 + r.recency))))
                ELSE 1.0 END AS p_alive
    FROM rfm r JOIN actuals a ON r.customer_id = a.customer_id
),
scores AS (
    SELECT customer_id, round(1.0 - p_alive, 10) AS score,
           CASE WHEN holdout_frequency = 0 THEN 1 ELSE 0 END AS label
    FROM alive
)
,
c AS (
    SELECT count(*) FILTER (WHERE p_alive > 0.5 AND holdout_revenue <> 0) AS tp,
           count(*) FILTER (WHERE p_alive > 0.5 AND holdout_revenue = 0) AS fp,
           count(*) FILTER (WHERE p_alive <= 0.5 AND holdout_revenue = 0) AS tn,
           count(*) FILTER (WHERE p_alive <= 0.5 AND holdout_revenue <> 0) AS fn,
           count(*) AS n
    FROM alive
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       (tp + tn) * 1.0 / n AS accuracy,
       tp * 1.0 / greatest(tp + fp, 1) AS precision,
       tp * 1.0 / greatest(tp + fn, 1) AS recall
FROM c
