SELECT source, sale_key, order_id, order_date, customer_id, product_name, category, region, quantity,
       unit_price, discount_pct, payment_mode, revenue
FROM (
    SELECT 'staging.sales_raw' AS source, *, revenue_clean AS revenue FROM warehouse_sales
    UNION ALL BY NAME SELECT 'stg_sales' AS source, * FROM ($staged_warehouse)
    UNION ALL BY NAME SELECT 'analytics.fact_sales' AS source, * FROM fact_history
)
WHERE order_date BETWEEN DATE '2022-09-20' AND DATE '2022-11-10'
