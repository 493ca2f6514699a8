WITH raw AS (
    SELECT * REPLACE (order_date::VARCHAR AS order_date)
    FROM warehouse_sales WHERE job_version IS DISTINCT FROM 'v1.0'
),
judged AS ($judged_lines)
SELECT * EXCLUDE (processed_at), NULL::VARCHAR AS quarantine_reason
FROM warehouse_sales WHERE job_version = 'v1.0'
UNION ALL
SELECT * EXCLUDE (processed_at, real_date, amount) REPLACE (real_date AS order_date)
FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT order_id, real_date, coalesce(customer_id, 'ANONYMOUS'), trim(product_name, ' '), category,
       $title_cased_region, quantity, unit_price, discount_pct, payment_mode, day(real_date)::INTEGER,
       dayname(real_date), isodow(real_date) >= 6, amount::DOUBLE, revenue_mismatch, 'v1.0', NULL
FROM judged WHERE reason IS NULL
