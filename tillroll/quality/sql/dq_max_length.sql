WITH raw AS (FROM raw_sales),
widths (column_name, max_allowed) AS (
    VALUES ('order_id', 20), ('customer_id', 20), ('product_name', 100), ('category', 50),
           ('region', 50), ('payment_mode', 50), ('day_of_week', 20), ('job_version', 10)
),
cells AS (
    FROM ($cleaned_lines) UNPIVOT (
        cell FOR column_name IN (
            order_id, customer_id, product_name, category, region, payment_mode, day_of_week,
            job_version
        )
    )
)
SELECT column_name, max_allowed,
       max(length(cell))::INTEGER AS longest_chars,
       max(strlen(cell))::INTEGER AS longest_bytes,
       count(*) FILTER (length(cell) > max_allowed) AS over_chars,
       count(*) FILTER (strlen(cell) > max_allowed) AS over_bytes
FROM widths LEFT JOIN cells USING (column_name)
GROUP BY ALL
