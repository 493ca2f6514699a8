-- The cohort mart of "staged".
SELECT cohort_month, months_since_first,
       count(DISTINCT customer_id) AS active_customers,
       $exact_revenue::DOUBLE AS cohort_revenue,
       $mean_revenue AS avg_revenue_per_customer
FROM ($cohort_lines)
GROUP BY ALL
