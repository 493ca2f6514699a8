-- The product mart of "staged".
SELECT product_name, category,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS units_sold,
       $exact_revenue::DOUBLE AS total_revenue,
       $mean_revenue AS avg_order_value,
       (
           sign(sum(discount_pct))
           * ((abs(sum(discount_pct)) * 20 + count(discount_pct)) // (2 * count(discount_pct)))
       ) / 10 AS avg_discount_pct,
       count(DISTINCT customer_id) AS unique_buyers,
       rank() OVER (PARTITION BY category ORDER BY $exact_revenue DESC NULLS LAST)
           AS revenue_rank_in_category
FROM staged
GROUP BY product_name, category
