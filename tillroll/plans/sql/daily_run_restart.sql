WITH raw AS (FROM raw_sales),
batch AS ($cleaned_lines),
loaded AS (
    SELECT order_date, revenue_clean AS revenue, true AS is_new FROM batch
    UNION ALL
    SELECT order_date, revenue_clean, false FROM warehouse_sales ANTI JOIN batch USING (order_date)
)
SELECT order_date,
       count(*) AS row_count, count(*) FILTER (is_new) AS new_rows, $exact_revenue::DOUBLE AS revenue
FROM loaded
GROUP BY ALL
