WITH raw AS (FROM raw_sales)
SELECT year, month,
       count(*) AS row_count,
       count(DISTINCT order_date) AS date_count,
       count(DISTINCT upload_id) AS upload_count
FROM ($cleaned_lines)
GROUP BY ALL
