-- The daily summary of "staged".
SELECT order_date AS summary_date, region, category,
       count(DISTINCT order_id)::INTEGER AS total_orders,
       $exact_revenue::DOUBLE AS total_revenue,
       $mean_revenue AS avg_order_value,
       count(DISTINCT customer_id)::INTEGER AS unique_customers
FROM staged
GROUP BY ALL
