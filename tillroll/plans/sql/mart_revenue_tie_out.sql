WITH sales AS ($loaded_warehouse),
layers AS (
    SELECT 'table' AS layer, date_trunc('month', order_date)::DATE AS month, customer_id,
           revenue_clean AS revenue
    FROM sales
    UNION ALL SELECT 'staging', order_month, customer_id, revenue FROM ($staged_lines)
    UNION ALL SELECT 'marts', order_month, customer_id, revenue FROM ($staged_warehouse)
),
months AS (
    SELECT month,
           coalesce($exact_revenue FILTER (layer = 'table'), 0) AS in_table,
           coalesce($exact_revenue FILTER (layer = 'staging'), 0) AS staged,
           coalesce($exact_revenue FILTER (layer = 'staging' AND is_known), 0) AS known,
           coalesce($exact_revenue FILTER (layer = 'marts'), 0) AS by_region,
           coalesce($exact_revenue FILTER (layer = 'marts' AND is_known), 0) AS by_cohort
    FROM (SELECT *, customer_id <> 'ANONYMOUS' AS is_known FROM layers)
    GROUP BY month
)
SELECT month,
       in_table::DOUBLE AS warehouse_revenue,
       (in_table - staged)::DOUBLE AS unsellable_revenue,
       by_region::DOUBLE AS region_mart_revenue,
       (staged - known)::DOUBLE AS anonymous_revenue,
       by_cohort::DOUBLE AS cohort_mart_revenue,
       by_region = staged AND by_cohort = known AS ties_out
FROM months
