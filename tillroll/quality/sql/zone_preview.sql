SELECT order_id, order_date, region, product_name, revenue_clean, year, month, processed_at_ns
FROM zone_sales
ORDER BY order_date, order_id, region, product_name, revenue_clean, year, month, processed_at_ns
LIMIT 8
