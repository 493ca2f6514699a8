WITH raw AS (FROM raw_sales),
batch AS ($cleaned_lines),
merged AS (
    SELECT year, month, order_date, revenue_clean AS revenue, true AS is_new FROM batch
    UNION ALL
    SELECT year, month, order_date, revenue_clean, false
    FROM zone_sales ANTI JOIN batch USING (order_date)
)
SELECT year, month, order_date,
       count(*) AS row_count, count(*) FILTER (is_new) AS new_rows, $exact_revenue::DOUBLE AS revenue
FROM merged
GROUP BY ALL
