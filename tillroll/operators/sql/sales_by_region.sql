-- The regional mart of "staged".
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue),
       (sum(total_revenue) OVER (PARTITION BY region ORDER BY month NULLS LAST, category NULLS LAST))
           ::DOUBLE AS cumulative_revenue
FROM (
    SELECT order_month AS month, region, category,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           sum(quantity)::BIGINT AS total_units_sold,
           $exact_revenue AS total_revenue,
           $mean_revenue AS avg_order_value
    FROM staged
    GROUP BY ALL
)
