WITH raw AS (FROM raw_sales)
SELECT region, count(*) AS row_count
FROM ($cleaned_lines)
WHERE region IS NOT NULL
GROUP BY ALL
ORDER BY row_count DESC
