WITH raw AS (FROM quarantine_backlog),
lines AS (
    SELECT 'zone' AS dataset, customer_id, order_date, revenue_clean AS revenue FROM zone_sales
    UNION ALL
    SELECT 'quarantine', customer_id, real_date, revenue FROM ($judged_lines)
    UNION ALL
    SELECT 'warehouse', customer_id, order_date, revenue_clean FROM warehouse_sales
    UNION ALL
    SELECT 'fact_sales', customer_id, order_date, revenue FROM fact_history
),
erased AS (
    SELECT dataset,
           CASE WHEN customer_id IS NULL THEN NULL
                WHEN max(order_date) OVER (PARTITION BY customer_id) >= DATE '2023-03-01'
                THEN customer_id
                ELSE 'ANONYMOUS'
           END AS customer_id,
           revenue
    FROM lines
)
SELECT dataset, customer_id, count(*) AS row_count, $exact_revenue::DOUBLE AS revenue
FROM erased
GROUP BY ALL
