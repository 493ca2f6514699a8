WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM warehouse_sales
),
days AS (
    SELECT calendar.order_date, count(warehouse_sales.order_date) AS row_count
    FROM calendar LEFT JOIN warehouse_sales USING (order_date)
    GROUP BY ALL
),
rated AS (
    SELECT days.*, if(count(earlier.row_count) = 4, median(earlier.row_count), NULL) AS baseline
    FROM days LEFT JOIN days AS earlier ON days.order_date - earlier.order_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN baseline IS NULL THEN 'unrated'
            WHEN row_count > 1.5 * baseline THEN 'high'
            WHEN row_count < 0.5 * baseline THEN 'low'
            ELSE 'normal'
       END AS status
FROM rated
