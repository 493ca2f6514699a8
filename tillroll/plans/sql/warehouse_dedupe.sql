SELECT order_id, order_date, customer_id, product_name, category, region, quantity, unit_price,
       discount_pct, payment_mode, max(processed_at) AS processed_at, count(*) AS copies
FROM warehouse_sales
GROUP BY ALL
