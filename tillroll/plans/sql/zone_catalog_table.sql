SELECT year, month,
       count(*) AS row_count,
       count(DISTINCT order_date) AS date_count,
       count(DISTINCT file_key) AS source_files
FROM zone_sales
GROUP BY ALL
