SELECT job_version,
       count(*) AS row_count,
       count(*) FILTER (
           day IS DISTINCT FROM day(order_date)
           OR day_of_week IS DISTINCT FROM dayname(order_date)
           OR is_weekend IS DISTINCT FROM (isodow(order_date) >= 6)
       ) AS wrong_calendar,
       count(*) FILTER (
           revenue_clean::DECIMAL(28, 2) IS DISTINCT FROM
           round(unit_price::DECIMAL(28, 2) * quantity * (100 - discount_pct::BIGINT) * 0.01, 2)
       ) AS wrong_revenue
FROM warehouse_sales
GROUP BY ALL
