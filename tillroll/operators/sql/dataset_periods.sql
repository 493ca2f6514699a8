-- Rows, revenue and customers per period of "raw"'s rejects, "batch", "sales" and what "staged" feeds.
SELECT dataset, period, count(*) AS row_count, $exact_revenue::DOUBLE AS revenue,
       sum(customers)::BIGINT AS customers
FROM (
    SELECT 'zone' AS dataset, order_date AS period, revenue_clean AS revenue, NULL::BIGINT AS customers
    FROM batch
    UNION ALL SELECT 'quarantine', NULL, NULL, NULL FROM ($judged_lines) WHERE reason IS NOT NULL
    UNION ALL SELECT 'warehouse', order_date, revenue_clean, NULL FROM sales
    UNION ALL SELECT 'fact_sales', order_date, revenue, NULL FROM staged WHERE order_date IS NOT NULL
    UNION ALL
    SELECT 'daily_sales_summary', summary_date, total_revenue, unique_customers FROM ($daily_summary)
    UNION ALL
    SELECT 'mart_sales_by_region', month, total_revenue, unique_customers FROM ($sales_by_region)
    UNION ALL
    SELECT 'mart_product_performance', NULL, total_revenue, unique_buyers FROM ($product_performance)
    UNION ALL
    SELECT 'mart_customer_cohorts', cohort_month, cohort_revenue, active_customers
    FROM ($customer_cohorts)
)
GROUP BY ALL
