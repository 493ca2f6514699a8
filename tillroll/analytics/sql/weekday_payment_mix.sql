SELECT day_of_week, is_weekend, payment_mode,
       count(*) AS row_count,
       count(DISTINCT order_id) AS total_orders,
       $exact_revenue::DOUBLE AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY day_of_week, is_weekend) AS row_share
FROM ($staged_warehouse)
GROUP BY day_of_week, is_weekend, payment_mode
