WITH versions AS (
    SELECT *, false AS is_new FROM (WITH staged AS ($staged_warehouse) FROM ($daily_summary))
    UNION ALL
    SELECT *, true
    FROM (WITH sales AS ($loaded_warehouse), staged AS ($staged_lines) FROM ($daily_summary))
)
SELECT summary_date, region, category,
       max(total_orders) FILTER (is_new) AS total_orders,
       max(total_revenue) FILTER (is_new) AS total_revenue,
       max(avg_order_value) FILTER (is_new) AS avg_order_value,
       max(unique_customers) FILTER (is_new) AS unique_customers,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN NOT bool_or(is_new) THEN 'deleted'
            WHEN count(DISTINCT (total_orders, total_revenue, avg_order_value, unique_customers)) = 1
                THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM versions
GROUP BY ALL
