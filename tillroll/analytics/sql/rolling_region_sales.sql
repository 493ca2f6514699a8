WITH lines AS (FROM ($staged_warehouse) WHERE order_date IS NOT NULL),
calendar AS (
    SELECT region,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM lines
    GROUP BY region
)
SELECT calendar.region, report_date,
       coalesce($exact_revenue FILTER (order_date = report_date), 0)::DOUBLE AS revenue,
       coalesce($exact_revenue FILTER (order_date > report_date - 7), 0)::DOUBLE AS revenue_7d,
       coalesce($exact_revenue, 0)::DOUBLE AS revenue_28d,
       count(DISTINCT nullif(customer_id, 'ANONYMOUS')) AS customers_28d
FROM calendar
LEFT JOIN lines
       ON lines.region IS NOT DISTINCT FROM calendar.region
      AND order_date BETWEEN report_date - 27 AND report_date
GROUP BY calendar.region, report_date
