WITH staged AS (FROM ($staged_warehouse) WHERE order_date IS NOT NULL),
lines AS ($cohort_lines),
triangle AS (
    SELECT cohort_month,
           unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(order_month) FROM lines))
           )) AS months_since_first,
           count(DISTINCT customer_id) AS cohort_size
    FROM lines
    GROUP BY cohort_month
)
SELECT triangle.*,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce($exact_revenue, 0)::DOUBLE AS revenue,
       (sum(coalesce($exact_revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since_first))
           ::DOUBLE / cohort_size AS cumulative_per_customer
FROM triangle LEFT JOIN lines USING (cohort_month, months_since_first)
GROUP BY cohort_month, months_since_first, cohort_size
