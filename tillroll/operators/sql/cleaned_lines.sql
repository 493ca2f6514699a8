-- The accepted rows of "raw" as the zone holds them, without a run time.
SELECT * EXCLUDE (revenue, real_date, amount, reason) REPLACE (
           real_date AS order_date,
           coalesce(customer_id, 'ANONYMOUS') AS customer_id,
           trim(product_name, ' ') AS product_name,
           $title_cased_region AS region
       ),
       day(real_date)::INTEGER AS day,
       dayname(real_date) AS day_of_week,
       isodow(real_date) >= 6 AS is_weekend,
       amount::DOUBLE AS revenue_clean,
       abs(revenue::DECIMAL(30, 6) - amount) > 0.01 AS revenue_mismatch,
       'v1.0' AS job_version,
       year(real_date)::INTEGER AS year,
       month(real_date)::INTEGER AS month
FROM ($judged_lines)
WHERE reason IS NULL
