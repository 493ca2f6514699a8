WITH ranked AS (
    SELECT order_month AS month, region, product_name,
           $exact_revenue::DOUBLE AS revenue,
           rank() OVER (PARTITION BY order_month, region ORDER BY $exact_revenue DESC) AS revenue_rank
    FROM ($staged_warehouse)
    WHERE order_date IS NOT NULL AND product_name IS NOT NULL AND revenue IS NOT NULL
    GROUP BY order_month, region, product_name
)
SELECT ranked.*, earlier.revenue_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
       ON earlier.month = ranked.month - INTERVAL 1 MONTH
      AND earlier.region IS NOT DISTINCT FROM ranked.region
      AND earlier.product_name = ranked.product_name
WHERE ranked.revenue_rank <= 3
