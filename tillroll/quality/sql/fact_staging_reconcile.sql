WITH compared AS (
    SELECT sale_key IS NOT NULL AS is_fact, order_id, order_date, customer_id, product_name,
           category, region, quantity, unit_price, discount_pct, payment_mode, revenue
    FROM (FROM fact_history UNION ALL BY NAME FROM ($staged_warehouse) WHERE order_date IS NOT NULL)
),
matched AS (
    SELECT * EXCLUDE (is_fact) FROM compared WHERE is_fact
    INTERSECT ALL
    SELECT * EXCLUDE (is_fact) FROM compared WHERE NOT is_fact
),
days AS (
    SELECT order_date,
           count(*) FILTER (is_fact) AS fact_rows,
           count(*) FILTER (NOT is_fact) AS staging_rows,
           coalesce($exact_revenue FILTER (is_fact), 0)::DOUBLE AS fact_revenue,
           coalesce($exact_revenue FILTER (NOT is_fact), 0)::DOUBLE AS staging_revenue,
           fact_rows - count(*) FILTER (is_fact IS NULL) AS unmatched_fact,
           staging_rows - count(*) FILTER (is_fact IS NULL) AS unmatched_staging
    FROM (FROM compared UNION ALL BY NAME FROM matched)
    GROUP BY order_date
)
SELECT *,
       CASE WHEN staging_rows = 0 THEN 'fact_only'
            WHEN fact_rows = 0 THEN 'staging_only'
            WHEN unmatched_fact + unmatched_staging = 0 THEN 'equal'
            ELSE 'different'
       END AS status
FROM days
