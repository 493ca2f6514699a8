WITH raw AS (FROM raw_sales JOIN uploads USING (upload_id)),
loaded AS (
    FROM ($cleaned_lines)
    QUALIFY rank() OVER (
        PARTITION BY order_date, object_key ORDER BY uploaded_at DESC, upload_id DESC
    ) = 1
),
visible AS (
    SELECT order_date, object_key, revenue_clean AS revenue FROM loaded
    UNION ALL
    SELECT order_date, NULL, revenue_clean FROM warehouse_sales ANTI JOIN loaded USING (order_date)
)
SELECT order_date,
       count(*) AS row_count,
       count(object_key) AS loaded_rows,
       count(DISTINCT object_key) AS source_files,
       $exact_revenue::DOUBLE AS revenue
FROM visible
GROUP BY ALL
