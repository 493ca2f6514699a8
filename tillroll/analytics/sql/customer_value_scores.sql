WITH customers AS (
    SELECT customer_id,
           (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count,
           coalesce($exact_revenue, 0)::DOUBLE AS revenue
    FROM ($staged_warehouse)
    WHERE order_date IS NOT NULL AND customer_id <> 'ANONYMOUS'
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customers
