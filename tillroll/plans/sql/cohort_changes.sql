WITH sales AS (
    SELECT *, false AS is_new FROM warehouse_sales
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ($loaded_warehouse)
),
customers AS (
    SELECT customer_id,
           min(order_month) FILTER (NOT is_new) AS old_cohort,
           min(order_month) FILTER (is_new) AS new_cohort
    FROM ($staged_lines)
    WHERE customer_id <> 'ANONYMOUS'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN old_cohort IS NULL THEN 'new'
            WHEN new_cohort IS NULL THEN 'gone'
            WHEN new_cohort < old_cohort THEN 'earlier'
            ELSE 'later'
       END AS movement
FROM customers
WHERE old_cohort IS DISTINCT FROM new_cohort
