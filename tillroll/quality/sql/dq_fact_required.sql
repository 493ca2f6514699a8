SELECT CASE WHEN order_date IS NOT NULL THEN 'order_id'
            WHEN order_id IS NOT NULL THEN 'order_date'
            ELSE 'both'
       END AS violation,
       * EXCLUDE (day, day_of_week, is_weekend, revenue_clean, revenue_mismatch, processed_at)
FROM warehouse_sales
WHERE order_id IS NULL OR order_date IS NULL
