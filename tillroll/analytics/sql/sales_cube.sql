SELECT grouping(order_month, region, category)::INTEGER AS rolled_up,
       order_month AS month, region, category,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_units_sold,
       $exact_revenue::DOUBLE AS total_revenue
FROM ($staged_warehouse)
GROUP BY CUBE (order_month, region, category)
HAVING count(*) > 0
