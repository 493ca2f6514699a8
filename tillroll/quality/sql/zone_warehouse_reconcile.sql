WITH compared AS (
    SELECT file_key IS NOT NULL AS in_zone, order_id, order_date, customer_id, product_name, category,
           region, quantity, unit_price, discount_pct, payment_mode, revenue_clean AS revenue
    FROM (FROM zone_sales UNION ALL BY NAME FROM warehouse_sales)
),
matched AS (
    SELECT * EXCLUDE (in_zone) FROM compared WHERE in_zone
    INTERSECT ALL
    SELECT * EXCLUDE (in_zone) FROM compared WHERE NOT in_zone
),
days AS (
    SELECT order_date,
           count(*) FILTER (in_zone) AS zone_rows,
           count(*) FILTER (NOT in_zone) AS warehouse_rows,
           coalesce($exact_revenue FILTER (in_zone), 0)::DOUBLE AS zone_revenue,
           coalesce($exact_revenue FILTER (NOT in_zone), 0)::DOUBLE AS warehouse_revenue,
           zone_rows - count(*) FILTER (in_zone IS NULL) AS unmatched_zone,
           warehouse_rows - count(*) FILTER (in_zone IS NULL) AS unmatched_warehouse
    FROM (FROM compared UNION ALL BY NAME FROM matched)
    GROUP BY order_date
)
SELECT *,
       CASE WHEN warehouse_rows = 0 THEN 'zone_only'
            WHEN zone_rows = 0 THEN 'warehouse_only'
            WHEN unmatched_zone + unmatched_warehouse = 0 THEN 'equal'
            ELSE 'different'
       END AS status
FROM days
