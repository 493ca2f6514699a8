SELECT order_id,
       min(order_date) AS order_date,
       min(customer_id) AS customer_id,
       count(*) AS line_count,
       count(DISTINCT product_name) AS product_count,
       sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price::DECIMAL(28, 2))::DOUBLE AS gross_value,
       $exact_revenue::DOUBLE AS order_value,
       count(DISTINCT customer_id) > 1 OR count(DISTINCT order_date) > 1 AS conflicting
FROM ($staged_warehouse)
GROUP BY order_id
